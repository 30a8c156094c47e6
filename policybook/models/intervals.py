"""Bootstrap confidence intervals for loss ratios.

Resampling the policies a thousand times would take a thousand full scans. Instead, policies are
hashed into a fixed number of buckets, and the buckets are resampled. A sum over resampled buckets
varies like a sum over resampled rows, and a single large loss still stands out in its bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from policybook.functions.money import safe_divide
from policybook.operators.frames import sum_by, sum_columns
from policybook.operators.joins import join_null_safe
from policybook.operators.skew import shuffle_partitions
from policybook.plans.marts import Marts
from policybook.sources.scratch import materialize

BUCKETS = 1024
RESAMPLES = 1000
MIN_POLICIES = 30
_COPIES_PER_TASK = 100_000

_AMOUNTS = {"premium": "annual_premium_amount", "paid": "total_settlement_paid"}


def loss_ratio_intervals(marts: Marts, confidence: float = 0.95) -> DataFrame:
    """Return the loss ratio and its bootstrap confidence interval for each line of business."""
    buckets = materialize(_aggregate_by_bucket(marts))
    line_totals = buckets.groupBy("policy_type").agg(
        *sum_columns(["policy_rows", *_AMOUNTS])
    )
    sampled_buckets = buckets.sparkSession.range(RESAMPLES * BUCKETS).select(
        floor(col("id") / BUCKETS).alias("resample"),
        pmod(xxhash64("id"), lit(BUCKETS)).alias("bucket"),
    )
    # Whole cents sum exactly as doubles, in any order, and much faster than wide decimals.
    buckets_in_cents = buckets.withColumns(
        {f"{name}_cents": (col(name) * 100).cast("double") for name in _AMOUNTS}
    )
    resamples = (
        sampled_buckets.join(buckets_in_cents, "bucket")
        .groupBy("policy_type", "resample")
        .agg(*sum_columns(f"{name}_cents" for name in _AMOUNTS))
    )

    def percentile_bound(quantile: float) -> Column:
        value = expr(
            f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY resampled_ratio)"
        )
        return when(col("policy_rows") >= MIN_POLICIES, value)

    tail = (1 - confidence) / 2
    return (
        join_null_safe(resamples, line_totals, ["policy_type"], "inner")
        .withColumn("resampled_ratio", safe_divide("paid_cents", "premium_cents"))
        .groupBy(
            "policy_type",
            "policy_rows",
            safe_divide("paid", "premium").alias("loss_ratio"),
        )
        .agg(
            percentile_bound(tail).alias("lower_bound"),
            percentile_bound(1 - tail).alias("upper_bound"),
        )
    )


def _aggregate_by_bucket(marts: Marts) -> DataFrame:
    """Bucket rows by a hash of their amounts and copy number, and return the totals per bucket.

    Identical rows are counted and then numbered in batches, which can be spread across tasks.
    """
    group_keys = ["policy_type", *_AMOUNTS.values()]
    batch_start = col("run")
    batch_end = least(batch_start + _COPIES_PER_TASK - 1, "count")
    policies = (
        marts.policy_summary(*group_keys, where=col("annual_premium_amount") > 0)
        .groupBy(*group_keys)
        .count()
        .withColumn("run", explode(sequence(lit(1), "count", lit(_COPIES_PER_TASK))))
    )
    policies = (
        policies.repartition(
            shuffle_partitions(policies.sparkSession), *group_keys, batch_start
        )
        .withColumn("copy", explode(sequence(batch_start, batch_end)))
        .withColumn("bucket", pmod(xxhash64(*_AMOUNTS.values(), "copy"), lit(BUCKETS)))
    )
    amounts = {name: col(column) for name, column in _AMOUNTS.items()}
    return sum_by(
        policies, ["policy_type", "bucket"], {"policy_rows": lit(1)} | amounts
    )
