"""Fixed-size, mergeable aggregates: HyperLogLog sketches and checksums."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    spark_partition_id,
    when,
    xxhash64,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
NUM_MERGE_GROUPS = 256


def build_distinct_sketch(id_col: str) -> Column:
    """Aggregate a column's non-null ids or hashes into a HyperLogLog sketch."""
    return hll_sketch_agg(id_col, DISTINCT_SKETCH_BITS)


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge HyperLogLog sketches and return the approximate distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def checksum(columns: Sequence[str], condition: Column) -> Column:
    """Compute an order-independent checksum string over the rows matching ``condition``."""
    # Spark's hash functions skip nulls, so prefix each value with a null indicator.
    row_hash = xxhash64(*[part for name in columns for part in (isnull(name), name)])
    hash_sum = F.sum(when(condition, row_hash.cast("decimal(19,0)")))
    return concat_ws(":", count_if(condition), hash_sum)


def merge_group_id() -> Column:
    """Bucket partitions into a bounded number of groups for a two-stage sketch merge."""
    return (spark_partition_id() % NUM_MERGE_GROUPS).alias("_group")
