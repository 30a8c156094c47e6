"""Reports of failing rows for remediation, one per check type."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from policybook.functions.logic import any_of, matching_condition_names
from policybook.operators.frames import union_all
from policybook.quality.checks import Relationship, RowCheck, TableReader, Unique

FilteredReader = Callable[[str, Column], DataFrame]


def missing_values(checks: Sequence[RowCheck], read_table: FilteredReader) -> DataFrame:
    """List each missing required value with its row's load timestamp."""
    return _list_failing_rows(checks, read_table, lambda df, _: [col("loaded_at")])


def list_invalid_values(
    checks: Sequence[RowCheck], read_table: FilteredReader, alias: str
) -> DataFrame:
    """List each violation with the invalid value in a column named by ``alias``."""

    def get_invalid_value(_: DataFrame, columns: Iterable[str]) -> list[Column]:
        candidates = [when(col("column_name") == name, col(name)) for name in columns]
        return [coalesce(*candidates).alias(alias)]

    return _list_failing_rows(checks, read_table, get_invalid_value)


def list_invalid_rows(
    checks: Sequence[RowCheck], read_table: FilteredReader, columns: Sequence[str]
) -> DataFrame:
    """List each row that fails a check, with the requested ``columns`` that exist in its table."""

    def get_existing_columns(df: DataFrame, _: Iterable[str]) -> list[Column]:
        return [col(name) for name in columns if name in df.columns]

    return _list_failing_rows(checks, read_table, get_existing_columns).select(
        "table_name", "row_id", *columns
    )


def list_duplicate_keys(checks: Sequence[Unique], read_table: TableReader) -> DataFrame:
    """List each duplicate key value, cast to string."""
    return union_all(
        check.offenders(read_table).select(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            col(check.column).cast("string").alias("key_value"),
            "occurrences",
        )
        for check in checks
    )


def list_orphan_rows(
    checks: Sequence[Relationship], read_table: TableReader
) -> DataFrame:
    """List each row whose foreign key has no match in the parent table."""
    orphans_by_check = {check: check.offenders(read_table) for check in checks}
    return union_all(
        df.select(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            _row_id(df),
            col(check.column).alias("missing_key"),
        )
        for check, df in orphans_by_check.items()
    )


def _list_failing_rows(
    checks: Sequence[RowCheck],
    read_table: FilteredReader,
    get_detail_columns: Callable[[DataFrame, Iterable[str]], list[Column]],
) -> DataFrame:
    """Return one row per failing row and column, using a single filtered scan of each table."""
    report_dfs = []
    for table in dict.fromkeys(check.table for check in checks):
        table_checks = [check for check in checks if check.table == table]
        violations = {
            column: any_of(
                check.broken() for check in table_checks if check.column == column
            )
            for column in dict.fromkeys(check.column for check in table_checks)
        }
        failed_df = read_table(table, any_of(violations.values()))
        report_dfs.append(
            failed_df.withColumn(
                "column_name", explode(matching_condition_names(violations))
            ).select(
                lit(table).alias("table_name"),
                "column_name",
                _row_id(failed_df),
                *get_detail_columns(failed_df, violations),
            )
        )
    return union_all(report_dfs)


def _row_id(df: DataFrame) -> Column:
    return col(df.columns[0]).alias("row_id")
