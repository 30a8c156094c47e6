"""Claims handling reports: volumes, backlog, settlement time and duplicate filings."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    get,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    posexplode,
    product,
    when,
    year,
)

from policybook.functions import labels
from policybook.functions.dates import hours_between
from policybook.functions.logic import all_not_null
from policybook.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, safe_divide
from policybook.functions.sketches import merge_group_id
from policybook.operators.frames import explode_records
from policybook.operators.joins import skew_safe_join
from policybook.operators.series import daily_totals
from policybook.operators.windows import ordered_window, previous_row
from policybook.plans.staging import Book

OVERDUE_AFTER_DAYS = 90
TRAILING_DAYS = 30
# 52 weeks, so that each day is compared with the same weekday in the prior year.
YEAR_BEFORE_DAYS = 364
# Keeps the rank error of a quantile near 0.015% of the group.
QUANTILE_SKETCH_SIZE = 20_000


def open_backlog(claims: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the count, amount and overdue count of the claims open at the end of each day.

    A claim changes the backlog on at most three days: when it is filed, when it becomes overdue
    and when it is closed. A running sum of the daily deltas avoids expanding each claim into one
    row for every day it was open.
    """
    filed_date = col("claim_date")
    closed_date = col("settlement_date")
    amount = col("claim_amount")
    overdue_date = date_add(filed_date, OVERDUE_AFTER_DAYS + 1)
    overdue_delta = (closed_date.isNull() | (closed_date > overdue_date)).cast("int")
    deltas = claims.filter(
        (filed_date <= end_date) & (closed_date.isNull() | (closed_date >= filed_date))
    ).select(
        explode_records(
            [
                {
                    "day": filed_date,
                    "filed": 1,
                    "closed": 0,
                    "amount": amount,
                    "overdue": 0,
                },
                {
                    "day": overdue_date,
                    "filed": 0,
                    "closed": 0,
                    "amount": None,
                    "overdue": overdue_delta,
                },
                {
                    "day": closed_date,
                    "filed": 0,
                    "closed": 1,
                    "amount": -amount,
                    "overdue": -overdue_delta,
                },
            ]
        )
    )
    opening_balance_date = start_date - timedelta(days=1)
    effective_date = when(col("day") < start_date, opening_balance_date).otherwise(
        col("day")
    )
    measures = {name: col(name) for name in ("filed", "closed", "amount", "overdue")}
    # An unpartitioned window is safe here: its input has only one row per day of the period.
    cumulative_window = Window.orderBy("date_day")
    return (
        daily_totals(
            deltas, [], effective_date, measures, opening_balance_date, end_date
        )
        .select(
            "date_day",
            col("filed").alias("filed_claims"),
            col("closed").alias("closed_claims"),
            F.sum(col("filed") - col("closed"))
            .over(cumulative_window)
            .alias("open_claims"),
            F.sum("amount")
            .over(cumulative_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("open_amount"),
            F.sum("overdue").over(cumulative_window).alias("open_over_90_days"),
        )
        .filter(col("date_day") >= start_date)
    )


def filing_trends(book: Book, start_date: date, end_date: date) -> DataFrame:
    """Count daily filings by line of business, with trailing, YTD and prior-year totals."""
    policy_types = book.policies.groupBy("policy_id", "policy_type").count()
    claims = skew_safe_join(
        book.claims.filter(all_not_null("claim_id", "claim_date")),
        policy_types,
        "policy_id",
    )
    lookback_start = start_date - timedelta(days=YEAR_BEFORE_DAYS + TRAILING_DAYS)
    measures = {"claim_count": coalesce("count", lit(1))}
    daily_counts = daily_totals(
        claims, ["policy_type"], col("claim_date"), measures, lookback_start, end_date
    )

    def sum_trailing_claims(offset_days: int) -> Column:
        window = Window.partitionBy("policy_type").orderBy("date_day")
        return F.sum("claim_count").over(
            window.rowsBetween(1 - TRAILING_DAYS - offset_days, -offset_days)
        )

    ytd_window = Window.partitionBy("policy_type", year("date_day")).orderBy("date_day")
    return (
        daily_counts.withColumns(
            {
                "trailing_30_days": sum_trailing_claims(0),
                "year_to_date": F.sum("claim_count").over(ytd_window),
                "prior_year_30_days": sum_trailing_claims(YEAR_BEFORE_DAYS),
            }
        )
        .withColumn(
            "year_over_year", safe_divide("trailing_30_days", "prior_year_30_days")
        )
        .filter(col("date_day") >= start_date)
    )


def settlement_percentiles(
    claims: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of settlement time by category and filing year.

    Uses a histogram with one row per duration in days to avoid sorting the claims in each group.
    """
    days = col("days_to_settlement")
    claim_count = col("count")
    group_window = Window.partitionBy("claim_category", "filing_year")
    histogram = (
        claims.filter(labels.is_settled() & days.isNotNull())
        .groupBy("claim_category", year("claim_date").alias("filing_year"), days)
        .count()
        .withColumn("through", F.sum(claim_count).over(group_window.orderBy(days)))
        .withColumn("in_group", F.sum(claim_count).over(group_window))
    )
    count_within_30_days = F.sum(when(days <= 30, claim_count).otherwise(0))
    return histogram.groupBy("claim_category", "filing_year").agg(
        F.sum(claim_count).alias("settled_claims"),
        *[
            F.min(when(100 * col("through") >= p * col("in_group"), days)).alias(
                f"p{p}_days"
            )
            for p in percentiles
        ],
        safe_divide(count_within_30_days, F.sum(claim_count)).alias(
            "within_30_days_share"
        ),
    )


def survival_curve(claims: DataFrame, valuation_date: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of claims still open, by days since filing.

    Claims open on the valuation date are right-censored: they count as at risk for as long as they
    have been observed. Unlike an average settlement time, the estimate includes these slow claims.
    """
    filed_date = col("claim_date")
    closed_date = col("settlement_date")
    category_window = Window.partitionBy("claim_category")
    conditional_survival = 1 - col("closed_claims") / col("at_risk")
    return (
        claims.filter(
            (filed_date <= valuation_date)
            & (closed_date.isNull() | (closed_date >= filed_date))
        )
        .groupBy(
            "claim_category",
            datediff(least(closed_date, lit(valuation_date)), filed_date).alias(
                "duration_days"
            ),
        )
        .agg(
            count("*").alias("ended"),
            count_if(closed_date <= valuation_date).alias("closed_claims"),
        )
        .select(
            "claim_category",
            "duration_days",
            F.sum("ended")
            .over(category_window.orderBy(desc("duration_days")))
            .alias("at_risk"),
            "closed_claims",
        )
        .filter(col("closed_claims") > 0)
        .withColumn(
            "still_open_share",
            product(conditional_survival).over(
                category_window.orderBy("duration_days")
            ),
        )
    )


def amount_quantiles(
    claims: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate claim amount percentiles for each category in a single pass.

    The KLL sketch stores integer cents, so every estimate is an actual claim amount. Sketches are
    merged in two stages, so that no task receives one from every input partition.
    """
    cents = (col("claim_amount") * 100).cast("bigint")
    ranks = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_bigint("sketch", ranks)
    return (
        claims.filter(all_not_null("claim_amount"))
        .select("claim_category", "claim_amount", merge_group_id())
        .groupBy("claim_category", "_group")
        .agg(
            count("*").alias("claim_count"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("claim_category")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "claim_category", "claim_count", posexplode(estimates).alias("at", "cents")
        )
        .select(
            "claim_category",
            get(lit(list(percentiles)), "at").alias("percentile"),
            "claim_count",
            (col("cents").cast("decimal(18,0)") / 100)
            .cast(MONEY_TYPE)
            .alias("approx_amount"),
        )
    )


def status_transitions(claim_updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated status updates, each with the claim's preceding one as ``previous``."""
    order_columns = ["changed_at", "update_id"]
    updates = claim_updates.filter(
        ~labels.is_delete() & col("claim_status").isNotNull()
    ).select("claim_id", *order_columns, "claim_status", *extra_columns)
    lag_columns = {"previous": previous_row("claim_status", *extra_columns)}
    return ordered_window(
        updates.distinct(), ["claim_id"], order_columns, lag_columns, like=updates
    )


def status_durations(claim_updates: DataFrame) -> DataFrame:
    """Count each claim status transition and summarize the hours spent in the prior status."""
    status_changes = status_transitions(claim_updates).filter(
        ~col("claim_status").eqNullSafe(col("previous.claim_status"))
    )
    transitions = ordered_window(
        status_changes,
        ["claim_id"],
        ["changed_at", "update_id"],
        {"left": previous_row("claim_status", "changed_at")},
        like=claim_updates,
    ).filter(all_not_null("left"))
    wait_hours = hours_between(col("left.changed_at"), col("changed_at"))
    return transitions.groupBy(
        col("left.claim_status").alias("from_status"),
        col("claim_status").alias("to_status"),
    ).agg(
        count("*").alias("moves"),
        count_distinct("claim_id").alias("claims"),
        avg(wait_hours).alias("avg_wait_hours"),
        F.max(wait_hours).alias("max_wait_hours"),
    )


def find_duplicate_filings(claims: DataFrame, within_days: int = 7) -> DataFrame:
    """Find claims filed up to ``within_days`` after one with the same policy, category and amount.

    Each filing is compared only with the preceding match, which avoids a pairwise comparison.
    """
    match_keys = ["policy_id", "claim_category", "claim_amount"]
    filings = claims.select("claim_id", *match_keys, "claim_date").dropna()
    lag_columns = {"previous": previous_row("claim_id", "claim_date")}
    return (
        ordered_window(
            filings.distinct(),
            match_keys,
            ["claim_date", "claim_id"],
            lag_columns,
            like=filings,
        )
        .select(
            *filings.columns,
            col("previous.claim_id").alias("previous_claim_id"),
            datediff("claim_date", "previous.claim_date").alias("days_apart"),
        )
        .filter(col("previous_claim_id") != col("claim_id"))
        .filter(col("days_apart") <= within_days)
    )
