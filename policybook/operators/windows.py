"""Skew-safe ordered window functions that split large groups across tasks.

A regular window sorts each group on a single core. Here a hot group is range-partitioned into
blocks, the window runs within each block, and a small table of block summaries carries values
across block boundaries. The rows are still shuffled only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from policybook.operators.joins import join_null_safe
from policybook.operators.skew import HotGroups, find_hot_groups

_BLOCK = "_block"
_SHARD = "_shard"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group up to the current row, including ties."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, value: Column, window: WindowSpec) -> Column:
        return self.aggregate(value).over(window)

    def block_summary(self, position: Column) -> Column:
        return self.aggregate(self.value)

    def from_other_blocks(self, summary: Column, window: WindowSpec) -> Column:
        return self.over(summary, window.rowsBetween(Window.unboundedPreceding, -1))


@dataclass(frozen=True)
class AdjacentRow:
    """A struct of columns from the previous (lag) or next (lead) row; null at the group boundary."""

    value: Column
    backwards: bool
    combine: Callable[[Column, Column], Column] = coalesce

    def over(self, value: Column, window: WindowSpec) -> Column:
        return (lag(value) if self.backwards else lead(value)).over(window)

    def block_summary(self, position: Column) -> Column:
        return (max_by if self.backwards else min_by)(self.value, position)

    def from_other_blocks(self, summary: Column, window: WindowSpec) -> Column:
        return self.over(summary, window)


def running_sum(value: Column) -> RunningAggregate:
    """Return a cumulative sum that ignores nulls."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: coalesce(local + carry, local, carry)
    )


def running_count() -> RunningAggregate:
    """Return a cumulative row count, which equals the rank when the ordering has no ties."""
    return running_sum(lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Return a cumulative maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a cumulative minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def previous_row(*columns: str) -> AdjacentRow:
    """Select ``columns`` from the previous row. The ordering must have no ties."""
    return AdjacentRow(struct(*columns), backwards=True)


def next_row(*columns: str) -> AdjacentRow:
    """Select ``columns`` from the next row. The ordering must have no ties."""
    return AdjacentRow(struct(*columns), backwards=False)


def ordered_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_exprs: Mapping[str, RunningAggregate | AdjacentRow],
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each window expression, partitioned by ``keys`` and sorted by ``order``.

    Sorting is ascending, nulls first. With no keys the whole table is one group. ``like`` is a
    DataFrame with keys and sort values similar to ``df`` that is cheaper to sample.
    """
    hot_groups = find_hot_groups(df if like is None else like, keys, order)
    if hot_groups is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {name: expr.over(expr.value, window) for name, expr in window_exprs.items()}
        )

    blocks_df = _with_block(df, hot_groups)
    # Rows equal to a split point all tie, so they share one result computed from the block
    # summaries. They do not need to be in the same partition, however many duplicates there are.
    on_split_point = col(_BLOCK) % 2 == 1

    summary_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    local_window = Window.partitionBy(*keys, _BLOCK, _SHARD).orderBy(*order)
    summary_cols = []
    carry_cols = []
    local_cols = {}
    result_cols = {}
    for name, expr in window_exprs.items():
        carry_name = f"_carry_{name}"
        summary_cols.append(expr.block_summary(hot_groups.position).alias(carry_name))
        carry_cols.append(
            when(on_split_point, expr.over(col(carry_name), summary_window))
            .otherwise(expr.from_other_blocks(col(carry_name), summary_window))
            .alias(carry_name)
        )
        local_cols[name] = expr.over(expr.value, local_window)
        combined = expr.combine(col(name), col(carry_name))
        result_cols[name] = when(on_split_point, col(carry_name)).otherwise(combined)

    # Safe to broadcast: a few rows per split point, and the sample size bounds the split points.
    carry_df = (
        blocks_df.filter(hot_groups.contains)
        .groupBy(*keys, _BLOCK)
        .agg(*summary_cols)
        .select(*keys, _BLOCK, *carry_cols)
    )
    windowed_df = blocks_df.withColumn(
        _SHARD, when(on_split_point, spark_partition_id())
    ).withColumns(local_cols)
    return (
        join_null_safe(windowed_df, broadcast(carry_df), [*keys, _BLOCK], "left")
        .withColumns(result_cols)
        .select(*dict.fromkeys([*df.columns, *window_exprs]))
    )


def _with_block(df: DataFrame, hot_groups: HotGroups) -> DataFrame:
    """Add an ordered block id: odd on a split point, even between them, null outside hot groups.

    Uses a binary search with one projection per step, which Spark's code generation can compile.
    """
    search_cols = {
        "_position": hot_groups.position,
        "_passed": when(hot_groups.contains, 0),
        "_on_cut": lit(False),
    }
    position, search_index, on_split_point = map(col, search_cols)
    df = df.withColumns(search_cols)
    for level in reversed(range(len(hot_groups.cuts).bit_length())):
        midpoint = get(
            hot_groups.as_array(hot_groups.cuts[2**level - 1 :: 2 ** (level + 1)]),
            search_index,
        )
        df = df.withColumns(
            {
                "_passed": 2 * search_index + when(midpoint < position, 1).otherwise(0),
                "_on_cut": on_split_point | midpoint.eqNullSafe(position),
            }
        )
    return df.withColumn(_BLOCK, 2 * search_index + on_split_point.cast("int")).drop(
        *search_cols
    )
