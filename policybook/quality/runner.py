"""Run a batch of data quality checks with one scan per table and a single shared shuffle.

Each row is unpivoted into failure candidates: one per checked key value, flagged if it is a parent
key, and one listing the row-level checks that the row fails. Grouping and counting the candidates
then evaluates all check types together. No join is needed, and partial aggregation reduces skew
from hot keys before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    split,
    when,
)

from policybook.functions.money import or_zero
from policybook.operators.frames import constant_table, union_all
from policybook.operators.sizing import fits_one_task, small_tasks
from policybook.plans.marts import MART_COLUMNS
from policybook.quality.checks import Check, Relationship, RowCheck, TableReader, Unique
from policybook.quality.suite import layer_of
from policybook.sources.schemas import RAW_TABLES
from policybook.sources.scratch import materialize

CHECK_RESULTS = "check_results"
# Stored results become stale when any of these tables changes in the same warehouse.
CHECKED_TABLES = (*RAW_TABLES, *MART_COLUMNS)


class ChecksFailedError(RuntimeError):
    """Raised when one or more required checks fail."""


def run_checks(
    checks: Sequence[Check],
    read_table: TableReader,
    equivalent_tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per check with its number of ``failures`` and whether it ``passed``.

    Failures are invalid rows, or duplicated values for a uniqueness check. ``equivalent_tables``
    maps a table to another with the same rows and values, so checks declared on both are
    evaluated once. Large tables are evaluated eagerly, in tasks of bounded size.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    canonical_checks = {
        check: _redirect_check(check, equivalent_tables or {}) for check in checks
    }
    check_ids = {
        check: i for i, check in enumerate(dict.fromkeys(canonical_checks.values()))
    }
    failure_counts = _count_failures(check_ids, read_table)
    if not fits_one_task(failure_counts):
        with small_tasks(failure_counts.sparkSession, failure_counts):
            failure_counts = materialize(failure_counts)
    check_metadata = constant_table(
        failure_counts.sparkSession,
        [
            (
                check_ids[canonical_checks[c]],
                layer_of(c.table),
                c.table,
                c.name,
                c.column,
            )
            for c in checks
        ],
        ["check", "layer", "table_name", "check_name", "target"],
    )
    # Safe to broadcast: the failure counts have at most one row per check.
    return (
        check_metadata.join(broadcast(failure_counts), "check", "left")
        .drop("check")
        .withColumn("failures", or_zero("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def failed_checks(results: DataFrame) -> list[str]:
    """Return a one-line summary of each failed check in ``results``."""
    return sorted(
        f"{row.table_name}.{row.target} {row.check_name}: {row.failures}"
        for row in results.filter(~col("passed")).collect()
    )


def require_passing(results: DataFrame) -> None:
    """Raise ``ChecksFailedError`` unless every check in ``results`` passed."""
    if failed := failed_checks(results):
        raise ChecksFailedError(f"{len(failed)} checks failed: {'; '.join(failed)}")


def _count_failures(
    check_ids: Mapping[Check, int], read_table: TableReader
) -> DataFrame:
    table_names = dict.fromkeys(table for check in check_ids for table in check.tables)
    tables = {name: read_table(name) for name in table_names}
    value_counts = (
        union_all(_failure_candidates(name, tables, check_ids) for name in tables)
        .groupBy("key_check", "number", "text")
        .agg(
            count_if(~col("is_parent")).alias("rows"),
            F.max("is_parent").alias("has_parent"),
        )
    )
    uniqueness_check_ids = [
        check_id for check, check_id in check_ids.items() if isinstance(check, Unique)
    ]
    is_uniqueness_check = col("key_check").isin(uniqueness_check_ids)
    is_failure = when(is_uniqueness_check, col("rows") > 1).otherwise(
        ~col("has_parent")
    )
    failed_check_ids = split(
        coalesce(col("key_check").cast("string"), "text"), ","
    ).cast("array<int>")
    return (
        value_counts.filter(is_failure)
        .withColumn("check", explode(failed_check_ids))
        .groupBy("check")
        .agg(
            F.sum(when(is_uniqueness_check, 1).otherwise(col("rows"))).alias("failures")
        )
    )


def _failure_candidates(
    table_name: str, tables: Mapping[str, DataFrame], check_ids: Mapping[Check, int]
) -> DataFrame:
    """Unpivot a table into its checked key values and row-level failures.

    Row-level failures have a null ``key_check`` and list the failed check IDs in ``text``.
    """
    failure_exprs = []
    stack_rows = ["int(NULL), bigint(NULL), nullif(_broken, ''), false"]
    for check, check_id in check_ids.items():
        if table_name not in check.tables:
            continue
        if isinstance(check, RowCheck):
            failure_exprs.append(when(check.broken(), str(check_id)))
            continue
        # Keep keys as bigint where possible: integers hash and shuffle faster than strings.
        is_bigint_key = all(
            (check.column, "bigint") in tables[table].dtypes for table in check.tables
        )
        value_sql = (
            f"`{check.column}`, NULL"
            if is_bigint_key
            else f"NULL, string(`{check.column}`)"
        )
        parent_flags = [
            i > 0 for i, table in enumerate(check.tables) if table == table_name
        ]
        stack_rows += [
            f"{check_id}, {value_sql}, {is_parent}" for is_parent in parent_flags
        ]
    return (
        tables[table_name]
        .withColumn("_broken", concat_ws(",", *failure_exprs))
        .selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
        .toDF("key_check", "number", "text", "is_parent")
        .filter("number IS NOT NULL OR text IS NOT NULL")
    )


def _redirect_check(check: Check, equivalent_tables: Mapping[str, str]) -> Check:
    check = replace(check, table=equivalent_tables.get(check.table, check.table))
    if isinstance(check, Relationship):
        return replace(check, parent=equivalent_tables.get(check.parent, check.parent))
    return check
