"""Diff a candidate mart build against the published build before promotion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    get,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from policybook.operators.frames import sum_columns, union_all
from policybook.operators.joins import skew_safe_join
from policybook.operators.sizing import small_tasks
from policybook.operators.skew import find_hot_groups, materialize_unless_small
from policybook.plans.marts import BOOK_MARTS, MART_COLUMNS
from policybook.sources.scratch import run_concurrently
from policybook.sources.warehouse import Warehouse

DIFF_TABLE = "mart_differences"

_COUNT_COLUMNS = ["old_rows", "new_rows"]


def compare_builds(
    spark: SparkSession, published: str, candidate: str, target: Warehouse
) -> bool:
    """Write a per-key diff of two warehouses' marts to ``target``. Return True if they differ."""
    old, new = (Warehouse(spark, root).snapshot() for root in (published, candidate))

    def diff_mart(name: str) -> DataFrame:
        versions = (
            snapshot.read(name).select(*MART_COLUMNS[name]) for snapshot in (old, new)
        )
        return diff_tables(*versions).select(lit(name).alias("table_name"), "*")

    diff_dfs = run_concurrently(spark, diff_mart, BOOK_MARTS).values()
    with small_tasks(spark, *diff_dfs):
        return not target.publish(DIFF_TABLE, union_all(diff_dfs)).isEmpty()


def diff_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the keys whose rows differ in value or count, using the first column as the key.

    ``changed_columns`` lists the columns whose distinct values differ for that key. Each row is
    shuffled once, by key. Only hot keys are aggregated across multiple tasks, so a skewed key's
    rows never all land in a single partition.
    """
    columns, key = old_df.columns, old_df.columns[0]
    counts_differ = col("old_rows") != col("new_rows")
    combined_df = old_df.selectExpr("*", "1 AS old_rows", "0 AS new_rows").union(
        new_df.selectExpr("*", "0 AS old_rows", "1 AS new_rows")
    )

    def count_rows(df: DataFrame) -> DataFrame:
        return df.groupBy(*columns).agg(*sum_columns(_COUNT_COLUMNS))

    hot_keys = find_hot_groups(combined_df, [key])
    non_hot_df = count_rows(
        (
            combined_df.filter(~hot_keys.contains) if hot_keys else combined_df
        ).repartition(key)
    )
    key_differs = F.max(counts_differ).over(Window.partitionBy(key))
    diff_df = _summarize_key_diffs(
        non_hot_df.withColumn("_differs", key_differs).filter("_differs"), columns
    )
    if hot_keys is None:
        return diff_df
    hot_df = materialize_unless_small(count_rows(combined_df.filter(hot_keys.contains)))
    affected_df = skew_safe_join(
        hot_df,
        hot_df.filter(counts_differ).select(key),
        key,
        "left_semi",
        null_safe=True,
    )
    return diff_df.union(_summarize_key_diffs(affected_df, columns))


def _summarize_key_diffs(affected_df: DataFrame, columns: list[str]) -> DataFrame:
    """Summarize each key's diff from all its distinct rows and their counts in each build."""
    key, (old_rows, new_rows) = columns[0], map(col, _COUNT_COLUMNS)
    cells = posexplode(array(*[col(name).cast("string") for name in columns]))
    value_counts_df = (
        affected_df.select(
            col(key).alias("key_value"),
            cells.alias("position", "value"),
            *_COUNT_COLUMNS,
        )
        .groupBy("key_value", "position", "value")
        .agg(*sum_columns(_COUNT_COLUMNS))
    )
    changed_position = when((old_rows == 0) | (new_rows == 0), col("position"))
    key_summary_df = value_counts_df.groupBy("key_value").agg(
        *[
            F.sum(when(col("position") == 0, col(name))).alias(name)
            for name in _COUNT_COLUMNS
        ],
        sort_array(collect_set(changed_position)).alias("positions"),
    )
    diff_type = (
        when(old_rows == 0, "added").when(new_rows == 0, "removed").otherwise("changed")
    )
    changed_columns = array_join(
        transform("positions", lambda i: get(lit(columns), i)), ","
    )
    return key_summary_df.select(
        "key_value",
        diff_type.alias("difference"),
        *_COUNT_COLUMNS,
        when(diff_type == "changed", changed_columns).alias("changed_columns"),
    )
