"""Micro-batch handlers that apply payment transactions to downstream tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from policybook.functions import labels
from policybook.functions.logic import all_not_null
from policybook.functions.money import or_zero, sum_or_zero
from policybook.operators.frames import sum_by
from policybook.operators.joins import skew_safe_join, join_parents, prune_by_batch_keys
from policybook.plans.marts import (
    MART_COLUMNS,
    POLICY_TOTALS,
    summary_measures,
    with_derived_column,
)
from policybook.sources.warehouse import Snapshot, Transaction
from policybook.streaming.state import upsert_totals, find_new_rows

TRANSACTION_EVENTS = "transaction_events"
DAILY_PREMIUM = "daily_premium"
FAILURE_EPISODES = "failure_episodes"

EPISODE_GAP_DAYS = 14


def is_payment_failure() -> Column:
    """A failed premium payment that can be placed on a policy and a day."""
    has_policy_and_date = all_not_null("policy_id", "transaction_date")
    return labels.is_premium_payment() & labels.is_failed() & has_policy_and_date


def append_facts(changes: Transaction, batch: DataFrame, policies: DataFrame) -> None:
    """Append new, deduplicated staged transactions, enriched with each policy's customer ID."""
    new_events = find_new_rows(
        batch, changes, TRANSACTION_EVENTS, batch.columns, "transaction_date"
    )
    policyholders = prune_by_batch_keys(
        batch, policies.select("policy_id", "customer_id"), "policy_id"
    )
    facts = join_parents(new_events, policyholders, "policy_id", like=batch)
    facts = with_derived_column(facts, "fct_transactions").select(
        *MART_COLUMNS["fct_transactions"]
    )
    changes.append({TRANSACTION_EVENTS: facts.sortWithinPartitions("transaction_date")})


def add_daily_premium(
    changes: Transaction, batch: DataFrame, policies: DataFrame
) -> None:
    """Add the batch to the premium totals by date and policy type, including all late data."""
    group_keys = ["transaction_date", "policy_type"]
    measure_types = {"transaction_count": "bigint"} | POLICY_TOTALS["fct_transactions"]
    policy_counts = policies.groupBy("policy_id", "policy_type").agg(
        count("*").alias("copies")
    )
    policy_counts = prune_by_batch_keys(batch, policy_counts, "policy_id")
    weighted_df = skew_safe_join(batch, policy_counts, "policy_id").fillna(
        {"copies": 1}
    )
    batch_totals = (
        sum_by(
            weighted_df, [*group_keys, "copies"], summary_measures("fct_transactions")
        )
        .groupBy(*group_keys)
        .agg(
            *[
                or_zero(F.sum(col(name) * col("copies"))).cast(data_type).alias(name)
                for name, data_type in measure_types.items()
            ]
        )
    )
    upsert_totals(changes, DAILY_PREMIUM, batch_totals, group_keys)


def merge_failures(changes: Transaction, failures: DataFrame) -> None:
    """Sessionize failed payments into episodes per policy, merging any episodes they connect.

    Single failures are stored too, because a later failure may extend them into an episode.
    """
    failure_date = col("transaction_date")
    spans = failures.groupBy("policy_id", failure_date.alias("first_failure")).agg(
        F.max(failure_date).alias("last_failure"),
        count("*").alias("failed_payments"),
        sum_or_zero("transaction_amount").alias("failed_amount"),
    )
    if FAILURE_EPISODES in changes:
        changes.merge(
            FAILURE_EPISODES,
            failures.select("policy_id"),
            lambda stored_episodes: _merge_spans_into_episodes(
                stored_episodes.unionByName(spans)
            ),
        )
    else:
        changes.replace({FAILURE_EPISODES: _merge_spans_into_episodes(spans)})


def repeated_failures(snapshot: Snapshot) -> DataFrame:
    """Return the stored episodes with two or more failed payments."""
    return snapshot.read(FAILURE_EPISODES).filter(col("failed_payments") >= 2)


def _merge_spans_into_episodes(spans: DataFrame) -> DataFrame:
    # A policy has at most two spans per day, one stored and one new, which bounds this window.
    policy_window = Window.partitionBy("policy_id").orderBy(
        "first_failure", "last_failure"
    )
    previous_max_end = F.max("last_failure").over(
        policy_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_gap = datediff("first_failure", previous_max_end) > EPISODE_GAP_DAYS
    return (
        spans.withColumn("follows_gap", follows_gap)
        .withColumn("episode", count_if("follows_gap").over(policy_window))
        .groupBy("policy_id", "episode")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failed_payments").alias("failed_payments"),
            sum_or_zero("failed_amount").alias("failed_amount"),
        )
        .drop("episode")
    )
