"""Helpers that read and update only the state table rows relevant to a micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_date

from policybook.operators.frames import union_all
from policybook.operators.joins import skew_safe_join, prune_by_batch_keys
from policybook.sources.scratch import materialize
from policybook.sources.warehouse import Snapshot, Transaction


def filter_by_dates(df: DataFrame, date_column: str, dates_df: DataFrame) -> DataFrame:
    """Return the rows whose ``date_column`` is in the single-column ``dates_df``, including null.

    The distinct dates, whose cardinality is bounded by the calendar, are collected into a literal
    filter. Predicate pushdown then uses Parquet statistics to skip data for other dates.
    """
    epoch_days_df = dates_df.select(unix_date(col(dates_df.columns[0]))).distinct()
    epoch_days = [day for (day,) in epoch_days_df.collect()]
    date_literals = [
        f"date_from_unix_date({day})" for day in epoch_days if day is not None
    ]
    matches_date = (
        expr(f"{date_column} IN ({', '.join(date_literals)})")
        if date_literals
        else lit(False)
    )
    return df.filter(
        matches_date | col(date_column).isNull() if None in epoch_days else matches_date
    )


def find_new_rows(
    batch: DataFrame,
    snapshot: Snapshot,
    table_name: str,
    key_columns: Sequence[str],
    date_column: str,
) -> DataFrame:
    """Return the distinct rows of ``batch`` not yet in the table, using a null-safe anti join.

    ``date_column`` must be one of ``key_columns``; only the batch's dates are scanned.
    """
    if table_name not in snapshot:
        return batch.distinct()
    stored_keys = filter_by_dates(
        snapshot.read(table_name), date_column, batch.select(date_column)
    ).select(*key_columns)
    stored_keys = prune_by_batch_keys(batch, stored_keys, *key_columns)
    return skew_safe_join(
        batch.distinct(),
        stored_keys,
        key_columns,
        "left_anti",
        null_safe=True,
        like=batch,
    )


def upsert_totals(
    changes: Transaction,
    table_name: str,
    batch_totals: DataFrame,
    key_columns: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Add ``batch_totals`` (one row per key) to stored totals. ``finalize`` adds derived columns."""
    if table_name not in changes:
        changes.replace({table_name: finalize(batch_totals)})
        return
    batch_totals = materialize(batch_totals)
    sum_exprs = [
        F.sum(c).cast(data_type).alias(c)
        for c, data_type in batch_totals.dtypes
        if c not in key_columns
    ]
    changes.merge(
        table_name,
        batch_totals.select(*key_columns),
        lambda stored_totals: finalize(
            union_all([stored_totals, batch_totals])
            .groupBy(*key_columns)
            .agg(*sum_exprs)
        ),
    )
