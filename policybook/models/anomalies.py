"""Score and rank anomalous claims relative to others in the same category.

Each signal is an integer level, where higher is more suspicious. A claim's surprisal on a signal is
``-log10`` of the fraction of claims in its category at or above its level, so 2 means one in a
hundred. The anomaly score is the sum of the surprisals (based on Li et al., ECOD, 2022). The method
needs no fraud labels or tuning, and reports the top contributing signal for each score.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    floor,
    greatest,
    isnull,
    lit,
    log10,
    log2,
    map_from_entries,
    struct,
    try_element_at,
    unix_date,
    when,
)

from policybook.functions import labels
from policybook.functions.logic import all_not_null
from policybook.functions.money import or_zero, safe_divide
from policybook.operators.frames import alias_columns, explode_records, union_all
from policybook.operators.joins import skew_safe_join
from policybook.operators.skew import materialize_unless_small
from policybook.operators.windows import ordered_window, running_count
from policybook.plans.staging import Book
from policybook.sources.scratch import materialize

RECENT_DAYS = 90
SIGNALS = (
    "large_amount",
    "near_coverage",
    "new_policy",
    "claim_burst",
    "failed_payments",
    "unknown_holder",
)

_DETAIL_COLUMNS = (
    "claim_id",
    "policy_id",
    "claim_date",
    "claim_category",
    "claim_amount",
)


def anomaly_scores(book: Book) -> DataFrame:
    """Return each claim row with its anomaly score, main reason and rank by descending score."""
    levels_df = materialize(_signal_levels(book))
    surprisals = {
        signal: or_zero(try_element_at("surprises", _level_key(lit(i), col(signal))))
        for i, signal in enumerate(SIGNALS)
    }
    max_surprisal = greatest(*surprisals.values())
    reason = coalesce(
        *[when((s == max_surprisal) & (s > 0), name) for name, s in surprisals.items()]
    )
    scored_df = skew_safe_join(
        levels_df, materialize_unless_small(_surprisal_maps(levels_df)), "peers"
    ).select(
        *_DETAIL_COLUMNS,
        F.round(sum(surprisals.values()), 6).alias("anomaly_score"),
        reason.alias("main_reason"),
    )
    scored_df = materialize_unless_small(
        scored_df.withColumn("highest_first", -col("anomaly_score")), levels_df
    )
    rank = {"anomaly_rank": running_count()}
    return ordered_window(scored_df, [], ["highest_first", "claim_id"], rank).drop(
        "highest_first"
    )


def _signal_levels(book: Book) -> DataFrame:
    customer_ids_df = book.customers.select(
        "customer_id", lit(True).alias("is_known")
    ).distinct()
    policy_terms_df = (
        skew_safe_join(book.policies, customer_ids_df, "customer_id")
        .groupBy("policy_id")
        .agg(
            F.min("policy_start_date").alias("started_on"),
            F.max("coverage_amount").alias("coverage"),
            F.max("is_known").alias("holder_known"),
        )
    )
    claims_df = skew_safe_join(book.claims, policy_terms_df, "policy_id")
    claims_df = skew_safe_join(
        claims_df, _recent_activity(book), ["policy_id", "claim_date"], like=book.claims
    )

    months_in_force = floor(datediff("claim_date", "started_on") / 30)
    coverage_tenths = safe_divide(10 * col("claim_amount"), "coverage")
    levels = {
        "large_amount": floor(4 * log2("claim_amount")),
        "near_coverage": when(coverage_tenths > 10, 11).when(
            coverage_tenths >= 0, floor(coverage_tenths)
        ),
        "new_policy": when(months_in_force < 0, 1).when(
            months_in_force < 12, -months_in_force
        ),
        "claim_burst": col("claim_burst"),
        "failed_payments": col("failed_payments"),
        "unknown_holder": col("holder_known").isNull().cast("bigint"),
    }
    # Normalize categories so that spelling variants don't end up in peer groups of their own.
    peer_group = labels.normalize_label(coalesce("claim_category", lit("")))
    return claims_df.select(
        *_DETAIL_COLUMNS, peer_group.alias("peers"), *alias_columns(levels)
    )


def _recent_activity(book: Book) -> DataFrame:
    """Compare recent claims and failed payments with the policy's baseline, for each claim date.

    Using each policy's own baseline rate avoids constantly flagging high-volume group plans.
    """
    failed_payments_df = book.transactions.filter(
        labels.is_premium_payment() & labels.is_failed()
    )
    events_df = union_all(
        [
            book.claims.select("policy_id", "claim_date", lit(1).alias("filed")),
            failed_payments_df.select(
                "policy_id", col("transaction_date").alias("claim_date")
            ),
        ]
    )
    daily_counts_df = (
        events_df.filter(all_not_null("policy_id", "claim_date"))
        .groupBy("policy_id", "claim_date")
        .agg(
            count("filed").alias("claims"), count_if(isnull("filed")).alias("failures")
        )
    )
    day = unix_date("claim_date")
    policy_window = Window.partitionBy("policy_id")
    rolling_window = policy_window.orderBy(day).rangeBetween(1 - RECENT_DAYS, 0)
    days_observed = greatest(
        F.max(day).over(policy_window) - F.min(day).over(policy_window), lit(365)
    )

    def burst_level(count_col: str) -> Column:
        expected_count = (
            F.sum(count_col).over(policy_window) * RECENT_DAYS / days_observed
        )
        return floor(2 * F.sum(count_col).over(rolling_window) / (1 + expected_count))

    return daily_counts_df.select(
        "*",
        burst_level("claims").alias("claim_burst"),
        burst_level("failures").alias("failed_payments"),
    ).filter(col("claims") > 0)


def _surprisal_maps(levels_df: DataFrame) -> DataFrame:
    """Build a map from (signal, level) key to surprisal for each peer group."""
    signal_records = explode_records(
        {"signal": i, "level": col(s)} for i, s in enumerate(SIGNALS)
    )
    signal_window = Window.partitionBy("peers", "signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc_nulls_last("level")))
    surprisal = log10(F.sum("count").over(signal_window) / tail_count)
    return (
        levels_df.select("peers", signal_records)
        .groupBy("peers", "signal", "level")
        .count()
        .withColumn("entry", struct(_level_key(col("signal"), col("level")), surprisal))
        .filter(all_not_null("level"))
        .groupBy("peers")
        .agg(map_from_entries(collect_list("entry")).alias("surprises"))
    )


def _level_key(signal_index: Column, level: Column) -> Column:
    return level * len(SIGNALS) + signal_index
