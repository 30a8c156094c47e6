"""Skew detection: find the groups that are too large for one task.

A group plan can account for a third of all transactions, and a broken feed can send millions of
null keys. Joins and windows use this module to find the hot keys to split. Detection uses a bounded
sample and affects only partitioning, never results. The outcome is cached, so a DataFrame is
sampled once per key and ordering, however many joins use it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    from_json,
    isnull,
    lit,
    mode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from policybook.functions.logic import any_of
from policybook.sources.scratch import materialize

SAMPLE_ROWS_PER_PARTITION = 40
MIN_SAMPLE_ROWS = 2_000
# Windows retain the sample as split points. Joins retain only counts, so they can sample far more.
MAX_SPLIT_POINTS = 50_000
MAX_SAMPLE_ROWS = 4_000_000
MAX_HOT_GROUPS = 5_000
# A group is hot when it would fill this share of an average shuffle partition on its own.
HOT_PARTITION_SHARE = 0.25
# Counts below this are treated as sampling noise.
MIN_HOT_SAMPLE_ROWS = 10

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class HotGroups:
    """Sample statistics for the hot groups of a table.

    Each group is identified by its key hash, ``fingerprint``, and ``sizes`` maps that hash to the
    sampled row count. ``cuts`` are the split points: sampled values of ``position``, as JSON in
    ascending order, that divide the groups into ranges of similar size. ``spread_by`` is an id
    column distributed evenly enough within every group to salt on, if there is one.
    """

    fingerprint: Column
    sizes: Mapping[int, int]
    position: Column
    position_type: DataType
    cuts: Sequence[str]
    null_keyed: frozenset[int]
    spread_by: str | None

    def without_null_keys(self) -> "HotGroups | None":
        """Return the groups with non-null keys, which can match in a regular join, or None."""
        sizes = {
            group: size
            for group, size in self.sizes.items()
            if group not in self.null_keyed
        }
        return replace(self, sizes=sizes) if sizes else None

    @property
    def contains(self) -> Column:
        """Whether a row belongs to a hot group."""
        return self.fingerprint.isin(list(self.sizes))

    @property
    def pieces(self) -> Column:
        """The number of salt buckets for a row's group: one per sampled row, or 1 if not hot."""
        largest_first = sorted(self.sizes.items(), key=lambda item: -item[1])
        sizes = expr(
            f"map({', '.join(f'{group}L, {size}' for group, size in largest_first)})"
        )
        return when(self.contains, sizes[self.fingerprint]).otherwise(1)

    def as_array(self, cuts: Sequence[str]) -> Column:
        """Parse the given split points into a constant array of positions."""
        json_array = lit(f"[{','.join(cuts)}]")
        return from_json(json_array, ArrayType(self.position_type), _JSON_OPTIONS)


_hot_groups_cache: WeakKeyDictionary[DataFrame, dict[tuple, HotGroups | None]] = (
    WeakKeyDictionary()
)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def materialize_unless_small(
    rows: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Materialize ``rows`` unless it, or its ``source`` if given, is small enough to broadcast.

    Intended for results that are usually far smaller than their input but unbounded. Once
    materialized, the actual size determines whether they are broadcast or shuffled. Pass ``source``
    when ``rows`` is the output of a join, because Spark greatly overestimates join sizes.
    """
    return (
        rows
        if is_broadcastable(rows if source is None else source)
        else materialize(rows)
    )


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> HotGroups | None:
    """Return the hot groups of ``rows`` by ``keys``, or None. Null counts as a regular key."""
    cache = _hot_groups_cache.setdefault(rows, {})
    cache_key = (tuple(keys), tuple(order))
    if cache_key not in cache:
        cache[cache_key] = None if is_broadcastable(rows) else _probe(rows, keys, order)
    return cache[cache_key]


def non_key_id_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return a list with the first id (bigint) column not in ``keys``, or an empty list."""
    return [
        name for name, dtype in rows.dtypes if dtype == "bigint" and name not in keys
    ][:1]


def _probe(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> HotGroups | None:
    if not (row_count := rows.count()):
        return None
    num_partitions = shuffle_partitions(rows.sparkSession)
    target_size = max(num_partitions * SAMPLE_ROWS_PER_PARTITION, MIN_SAMPLE_ROWS)
    sample_size = min(
        target_size, MAX_SPLIT_POINTS if order else MAX_SAMPLE_ROWS, row_count
    )
    hot_threshold = max(
        MIN_HOT_SAMPLE_ROWS, HOT_PARTITION_SHARE * sample_size / num_partitions
    )

    id_cols = non_key_id_columns(rows, [*keys, *order])
    fingerprint = xxhash64(lit(0), *keys)
    position = struct(fingerprint.alias("fingerprint"), *order)
    sample_df = rows.select(*keys, *order, *id_cols).sample(
        fraction=sample_size / row_count, seed=0
    )
    sample_df = sample_df.select(
        position.alias("position"),
        any_of(map(isnull, keys)).alias("null_keyed"),
        F.hash(lit(0), *id_cols).alias("id"),
    )
    split_points = sort_array(collect_set("position"))
    max_id_frequency = count("*") - F.size(array_remove(collect_list("id"), mode("id")))
    hot_groups = sorted(
        sample_df.groupBy("position.fingerprint")
        .agg(
            count("*").alias("sampled"),
            transform(split_points, lambda point: to_json(point, _JSON_OPTIONS)).alias(
                "cuts"
            ),
            F.min("null_keyed").alias("null_keyed"),
            max_id_frequency.alias("copies"),
        )
        .filter(col("sampled") >= hot_threshold)
        .orderBy(desc("sampled"), "fingerprint")
        .take(MAX_HOT_GROUPS)
    )
    if not hot_groups:
        return None
    return HotGroups(
        fingerprint=fingerprint,
        sizes={group.fingerprint: group.sampled for group in hot_groups},
        position=position,
        position_type=sample_df.schema["position"].dataType,
        cuts=[point for group in hot_groups for point in group.cuts],
        null_keyed=frozenset(
            group.fingerprint for group in hot_groups if group.null_keyed
        ),
        spread_by=(
            id_cols[0]
            if id_cols and all(group.copies < hot_threshold for group in hot_groups)
            else None
        ),
    )
