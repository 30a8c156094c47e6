"""Test that skew-safe operators match native Spark results and balance rows across partitions."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lead, lit, spark_partition_id

from policybook.operators import windows
from policybook.operators.components import connected_components
from policybook.operators.frames import constant_table, first_per_key
from policybook.operators.joins import skew_safe_join, join_parents, prune_by_batch_keys
from policybook.operators.series import daily_totals
from policybook.operators.skew import find_hot_groups
from policybook.reports.queries import top_loss_customers
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    new_session,
    physical_plan,
    collect_rows,
)

ROW_COUNT = 6_000


@pytest.fixture
def spread(spark):
    """Return a session with AQE disabled so shuffle partitions are not coalesced or split."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    return new_session(spark, NO_BROADCAST_CONF | settings)


def make_skewed_df(spark) -> DataFrame:
    """Build rows where a third have key 7 (half tied on ``step``) and a third have a null key."""
    return spark.range(0, ROW_COUNT, 1, 32).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key",
        "CASE WHEN id % 6 = 0 THEN 40 WHEN id % 47 > 0 THEN id * 31 % 997 END AS step",
        "if(id % 11 = 0, NULL, id % 13 - 6) AS value",
    )


def table(spark) -> DataFrame:
    return spark.range(600).selectExpr("nullif(id % 400, 9) AS key", "id AS payload")


def largest_task_share(df: DataFrame) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_matches_native_join(large, how):
    expected = collect_rows(make_skewed_df(large).join(table(large), "key", how))
    assert_same_rows(
        skew_safe_join(make_skewed_df(large), table(large), "key", how), expected
    )


def test_null_safe_join_matches_null_keys(large):
    matched_df = skew_safe_join(
        make_skewed_df(large), table(large), "key", "left_semi", null_safe=True
    )
    assert matched_df.filter("key IS NULL").count() == ROW_COUNT // 3


def test_skew_safe_join_distributes_hot_and_null_keys(spread):
    assert (
        largest_task_share(make_skewed_df(spread).join(table(spread), "key", "left"))
        > 0.3
    )
    assert (
        largest_task_share(skew_safe_join(make_skewed_df(spread), table(spread), "key"))
        < 0.1
    )


def test_skew_safe_join_distributes_duplicates_and_single_partition_input(spread):
    assert (
        largest_task_share(
            skew_safe_join(make_skewed_df(spread).select("key"), table(spread), "key")
        )
        < 0.1
    )
    assert (
        largest_task_share(
            skew_safe_join(make_skewed_df(spread).coalesce(1), table(spread), "key")
        )
        < 0.1
    )


def test_skew_safe_join_broadcasts_only_small_tables(spark, large):
    assert "BroadcastHashJoin" in physical_plan(
        skew_safe_join(make_skewed_df(spark), table(spark), "key")
    )
    assert "Broadcast" not in physical_plan(
        skew_safe_join(make_skewed_df(large), table(large), "key")
    )


def test_skew_safe_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError):
        skew_safe_join(make_skewed_df(spark), table(spark), "key", "full")
    with pytest.raises(TypeError):
        skew_safe_join(
            make_skewed_df(spark), table(spark).selectExpr("int(key) AS key"), "key"
        )


def test_join_parents_distributes_skewed_parent_keys(spread):
    joined_df = join_parents(table(spread), make_skewed_df(spread), "key")
    assert_same_rows(
        joined_df,
        collect_rows(table(spread).join(make_skewed_df(spread), "key", "left")),
    )
    assert largest_task_share(joined_df) < 0.15


def test_large_table_is_pruned_by_small_batch_without_shuffle(spark):
    pruned_df = prune_by_batch_keys(spark.range(5, 8), spark.range(5_000_000), "id")
    assert "hashpartitioning" not in physical_plan(pruned_df)
    assert_same_rows(pruned_df, [(5,), (6,), (7,)])


def test_first_per_key_applies_partial_group_limit_before_shuffle(spark, tidy):
    for result in (
        first_per_key(make_skewed_df(spark), ["key"], [col("id")]),
        top_loss_customers(spark, tidy),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", physical_plan(result))


def test_uniform_keys_have_no_hot_groups(large):
    assert find_hot_groups(large.range(ROW_COUNT), ["id"]) is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_native_windows(large, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy("step")
    terms = {
        "sum": windows.running_sum(value),
        "count": windows.running_count(),
        "max": windows.running_max(value * col("step")),
        "min": windows.running_min(value * col("step")),
    }
    expected_df = make_skewed_df(large).select(
        "*", *[t.aggregate(t.value).over(window) for t in terms.values()]
    )
    assert_same_rows(
        windows.ordered_window(make_skewed_df(large), keys, ["step"], terms),
        collect_rows(expected_df),
    )


def test_previous_and_next_row_match_lag_and_lead(large):
    window = Window.partitionBy("key").orderBy("step", "id")
    expected_df = make_skewed_df(large).select(
        "id", lag("value").over(window), lead("value").over(window)
    )
    terms = {
        "before": windows.previous_row("value"),
        "after": windows.next_row("value"),
    }
    actual_df = windows.ordered_window(
        make_skewed_df(large), ["key"], ["step", "id"], terms
    )
    assert_same_rows(
        actual_df.select("id", "before.value", "after.value"), collect_rows(expected_df)
    )


def test_windows_distribute_hot_groups_and_ties(spread):
    terms = {"count": windows.running_count()}
    counts_df = windows.ordered_window(make_skewed_df(spread), ["key"], ["step"], terms)
    assert largest_task_share(counts_df) < 0.1


def test_partition_assignment_is_independent_of_input_order(spread):
    """A stage retried after executor loss may receive its rows in any order."""

    def get_partition_assignments(df: DataFrame) -> list[set[tuple]]:
        terms = {"count": windows.running_count()}
        results = (
            skew_safe_join(df, table(spread), "key", like=make_skewed_df(spread)),
            windows.ordered_window(
                df, ["key"], ["step"], terms, like=make_skewed_df(spread)
            ),
        )
        return [
            set(collect_rows(result.select("*", spark_partition_id())))
            for result in results
        ]

    reversed_df = make_skewed_df(spread).sortWithinPartitions(desc("id"))
    assert get_partition_assignments(
        make_skewed_df(spread)
    ) == get_partition_assignments(reversed_df)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1500, n) for n in range(1000, 2000)]
    edges = random.Random(1).sample(
        chain + star + star + [(5000, 5000), (-1, -2)], 2302
    )
    components_df = connected_components(constant_table(spark, edges, ["a", "b"]))
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert_same_rows(
        summary_df.drop("component"), [(0, 300, 301), (1000, 1999, 1000), (-2, -1, 2)]
    )


def test_daily_totals_fill_gaps_and_keep_groups_outside_date_range(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    rows = [("in", days[1]), ("in", days[1]), ("out", date(1900, 1, 1))]
    events = constant_table(spark, rows, ["group", "day"])
    totals = daily_totals(
        events, ["group"], col("day"), {"n": lit(1)}, days[0], days[2]
    )
    expected = [("in", day, n) for day, n in zip(days, [0, 2, 0])] + [
        ("out", d, 0) for d in days
    ]
    assert_same_rows(totals, expected)
