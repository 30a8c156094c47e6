"""Micro-batch handlers that apply claims and claim updates to downstream tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    size,
    to_date,
    unix_date,
)

from policybook.functions.logic import any_of, matching_condition_names
from policybook.functions.money import total
from policybook.incremental.changelog import TrackedTable
from policybook.operators.frames import union_all
from policybook.operators.joins import skew_safe_join, prune_by_batch_keys
from policybook.plans.marts import DerivedMarts
from policybook.plans.staging import Book
from policybook.quality.checks import NotNull, Rule
from policybook.quality.suite import checks_on_feed
from policybook.reports.portfolio import loss_ratio_by_type, with_loss_ratio
from policybook.sources.schemas import CLAIMS, POLICIES
from policybook.sources.scratch import materialize
from policybook.sources.warehouse import Transaction
from policybook.streaming.state import upsert_totals, filter_by_dates, find_new_rows

LOSS_RATIO = "loss_ratio_by_policy_type"
DAILY_QUALITY = "claim_update_quality"
CHECKED_UPDATES = "checked_claim_updates"
BAD_UPDATES = "bad_claim_updates"
FILINGS_AND_FAILURES = "filings_and_failure_days"
CLAIMS_AFTER_FAILURE = "claims_after_failed_payment"

ALERT_THRESHOLD_PERCENT = 2
MATCH_WITHIN_DAYS = 30

# The claim state that the stored loss ratio was computed from.
_CLAIMS = TrackedTable(
    "loss_ratio_claims", CLAIMS, ("policy_id", "claim_status", "settlement_amount")
)


def update_loss_ratio(changes: Transaction, updates: DataFrame, book: Book) -> None:
    """Apply the net payout delta from a batch of claim updates to each policy type's loss ratio.

    Payouts are additive, so the delta is the standard report run over the added claims and the
    superseded claims, with the superseded amounts negated.
    """
    if _CLAIMS.name not in changes:
        changes.replace(
            {
                _CLAIMS.name: _CLAIMS.starting_rows(book.claims),
                LOSS_RATIO: loss_ratio_by_type(DerivedMarts(book)),
            }
        )
    claim_diff = _CLAIMS.apply(changes, updates)
    reversals = claim_diff.removed.withColumn(
        "settlement_amount", -col("settlement_amount")
    )
    claim_deltas = materialize(claim_diff.added.unionByName(reversals))
    policies = skew_safe_join(
        book.policies, claim_deltas.select("policy_id"), "policy_id", "left_semi"
    )
    payout_deltas = loss_ratio_by_type(
        DerivedMarts(Book.from_staged({POLICIES: policies, CLAIMS: claim_deltas}))
    ).select("policy_type", "total_settlement_paid")
    totals_by_type = (
        union_all([changes.read(LOSS_RATIO), payout_deltas])
        .groupBy("policy_type")
        .agg(
            F.sum("policy_count").alias("policy_count"),
            total("total_annual_premium").alias("total_annual_premium"),
            total("total_settlement_paid").alias("total_settlement_paid"),
        )
    )
    changes.replace({LOSS_RATIO: with_loss_ratio(totals_by_type)})


def check_updates(
    changes: Transaction, updates: DataFrame, policies: DataFrame
) -> None:
    """Validate unseen updates, quarantine invalid ones and increment the daily quality counts."""
    dedup_keys = ["update_id", "change_day"]
    dated_updates = updates.withColumn("change_day", to_date("changed_at"))
    new_updates = find_new_rows(
        dated_updates, changes, CHECKED_UPDATES, dedup_keys, "change_day"
    )
    known_policies = policies.select("policy_id", lit(True).alias("is_known"))
    known_policies = prune_by_batch_keys(
        updates, known_policies, "policy_id"
    ).distinct()
    failure_conditions = {
        "missing_values": any_of(
            check.broken() for check in checks_on_feed(CLAIMS, NotNull)
        ),
        "unknown_policies": col("policy_id").isNotNull() & col("is_known").isNull(),
        "broken_rules": any_of(
            check.broken() for check in checks_on_feed(CLAIMS, Rule)
        ),
    }
    checked_updates = materialize(
        skew_safe_join(new_updates, known_policies, "policy_id", like=updates).select(
            *dated_updates.columns,
            matching_condition_names(failure_conditions).alias("reasons"),
        )
    )
    is_invalid = size("reasons") > 0
    changes.append(
        {
            CHECKED_UPDATES: checked_updates.select(*dedup_keys).sortWithinPartitions(
                "change_day"
            ),
            BAD_UPDATES: checked_updates.filter(is_invalid),
        }
    )
    daily_counts = checked_updates.groupBy("change_day").agg(
        count("*").alias("updates"),
        *[
            count_if(array_contains("reasons", reason)).alias(reason)
            for reason in failure_conditions
        ],
        count_if(is_invalid).alias("bad_updates"),
    )
    exceeds_threshold = 100 * col("bad_updates") > ALERT_THRESHOLD_PERCENT * col(
        "updates"
    )
    upsert_totals(
        changes,
        DAILY_QUALITY,
        daily_counts,
        ["change_day"],
        lambda df: df.withColumn("alert", exceeds_threshold),
    )


def filings_and_failures(claims: DataFrame, failed_payments: DataFrame) -> DataFrame:
    """Union both event types as ``policy_id``, ``day`` and ``claim_id`` (null for failures)."""
    filings = claims.select(
        "policy_id", col("claim_date").alias("day"), "claim_id"
    ).dropna()
    failures = failed_payments.select("policy_id", col("transaction_date").alias("day"))
    return union_all([filings, failures])


def match_claims_to_failures(changes: Transaction, events: DataFrame) -> None:
    """Append this batch's new matches between claims and recent payment failures.

    A match is new if either side is new: new filings are joined to all failures, and new failures
    are joined to previously stored filings.
    """
    new_events = materialize(
        find_new_rows(events, changes, FILINGS_AND_FAILURES, events.columns, "day")
    )
    if FILINGS_AND_FAILURES in changes:
        date_range = sequence(
            col("day") - MATCH_WITHIN_DAYS, col("day") + MATCH_WITHIN_DAYS
        )
        candidate_dates = (
            new_events.select("day").distinct().select(explode(date_range))
        )
        stored_events = filter_by_dates(
            changes.read(FILINGS_AND_FAILURES), "day", candidate_dates
        )
        matches = _join_filings_to_failures(
            new_events, new_events.unionByName(stored_events)
        ).unionByName(_join_filings_to_failures(stored_events, new_events))
    else:
        matches = _join_filings_to_failures(new_events, new_events)
    changes.append(
        {
            FILINGS_AND_FAILURES: new_events.sortWithinPartitions("day"),
            CLAIMS_AFTER_FAILURE: matches,
        }
    )


def _join_filings_to_failures(
    filing_events: DataFrame, failure_events: DataFrame
) -> DataFrame:
    """Range join on policy and 31-day bucket, so each filing joins at most 62 failure days."""

    def date_bucket(date_column: str) -> Column:
        return floor(unix_date(date_column) / (MATCH_WITHIN_DAYS + 1))

    filings = (
        filing_events.filter(col("claim_id").isNotNull())
        .withColumnRenamed("day", "claim_date")
        .withColumn("period", date_bucket("claim_date"))
    )
    failures = failure_events.filter(col("claim_id").isNull()).select(
        "policy_id",
        col("day").alias("failed_on"),
        explode(array(date_bucket("day"), date_bucket("day") + 1)).alias("period"),
    )
    return (
        skew_safe_join(filings, failures, ["policy_id", "period"], "inner")
        .select("claim_id", "policy_id", "claim_date", "failed_on")
        .withColumn("days_before", datediff("claim_date", "failed_on"))
        .filter(col("days_before").between(0, MATCH_WITHIN_DAYS))
    )
