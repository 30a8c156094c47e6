"""Single-pass profiling of the raw tables using fixed-size sketches.

Each task builds sketches for its own partition. These are merged in two stages, so that the final
task receives a few hundred sketches rather than one per input file.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, expr, inline, lit, struct

from policybook.functions.logic import all_not_null
from policybook.functions.money import or_zero
from policybook.functions.sketches import (
    estimate_distinct_count,
    build_distinct_sketch,
    merge_group_id,
)
from policybook.operators.frames import constant_table, union_all

# Track this many keys per possible heavy hitter to keep the error under a quarter of min_share.
TRACKED_PER_HEAVY_HITTER = 12


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for every column."""

    def build_partial_profiles(table: str, df: DataFrame) -> DataFrame:
        hashes = [
            expr(f"nvl2(`{c}`, xxhash64(`{c}`), NULL) AS `{c}`") for c in df.columns
        ]
        agg_exprs = [
            struct(
                count(c).alias("filled"), build_distinct_sketch(c).alias("sketch")
            ).alias(c)
            for c in df.columns
        ]
        return (
            _group_by_merge_group(df, *hashes)
            .agg(lit(table).alias("table_name"), count("*").alias("_rows"), *agg_exprs)
            .unpivot(["table_name", "_rows"], df.columns, "column_name", "values")
        )

    # List the columns separately, so that empty tables still appear in the result.
    columns_df = constant_table(
        next(iter(tables.values())).sparkSession,
        [(table, column) for table, df in tables.items() for column in df.columns],
        ["table_name", "column_name"],
    )
    return (
        union_all(
            [
                columns_df,
                *[build_partial_profiles(table, df) for table, df in tables.items()],
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            or_zero(F.sum("_rows")).alias("row_count"),
            or_zero(F.sum("_rows") - F.sum("values.filled")).alias("null_count"),
            estimate_distinct_count("values.sketch").alias("approx_distinct"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.001
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of the non-null rows in ``column``.

    Counts are approximate. To avoid false negatives, values down to half of ``min_share`` may also
    be returned.
    """
    top_k = int(2 / min_share)
    max_items_tracked = lit(int(TRACKED_PER_HEAVY_HITTER / min_share))
    partial_df = _group_by_merge_group(
        df.filter(all_not_null(column)), col(column)
    ).agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", col(column), max_items_tracked).alias(
            "sketch"
        ),
    )
    # Group by a constant, so that an empty table yields no rows rather than an empty sketch.
    merged_df = partial_df.groupBy(lit(column)).agg(
        F.sum("rows").alias("keyed_rows"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        merged_df.select(
            inline(top_items).alias("key_value", "approx_rows"), "keyed_rows"
        )
        .filter(col("approx_rows") >= 0.75 * min_share * col("keyed_rows"))
        .select("key_value", "keyed_rows", "approx_rows")
    )


def _group_by_merge_group(df: DataFrame, *columns: Column) -> GroupedData:
    return df.select(merge_group_id(), *columns).groupBy("_group")
