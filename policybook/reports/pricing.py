"""Pricing reports: credibility-weighted loss ratios, reinsurance layers and catastrophe events."""

from collections.abc import Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    dayofweek,
    greatest,
    lag,
    least,
    lit,
    nullif,
    sqrt,
    unix_date,
    when,
    year,
)

from policybook.functions import labels
from policybook.functions.logic import all_not_null
from policybook.functions.money import or_zero, safe_divide, total, sum_or_zero
from policybook.operators.frames import explode_records, sum_by
from policybook.plans.marts import Marts

# Attachment point of each reinsurance layer, in dollars. The top layer has no upper limit.
LAYER_ATTACHMENTS = (0, 10_000, 25_000, 100_000, 250_000)

# A surge day has at least twice the baseline claim count and exceeds the baseline by more than
# this many Poisson standard deviations.
SURGE_DEVIATIONS = 4
BASELINE_WEEKS_EITHER_SIDE = 4
EVENT_GAP_DAYS = 3


def credibility_loss_ratios(marts: Marts) -> DataFrame:
    """Blend state and line-of-business loss ratios using Buehlmann-Straub credibility.

    Credibility increases with a state's premium and with the between-state variance relative to
    the within-state variance. If the estimated between-state variance is not positive, every state
    gets the loss ratio of its line of business.
    """
    amount_cols = ("annual_premium_amount", "total_settlement_paid")
    premium, paid = map(col, amount_cols)
    state_totals = (
        marts.policy_summary(
            "policy_type", "state_code", *amount_cols, where=premium > 0
        )
        .groupBy("policy_type", "state_code")
        .agg(
            F.count("*").alias("policy_rows"),
            total(premium).alias("premium"),
            total(paid).alias("paid"),
            F.sum(safe_divide(paid, premium) * paid).alias("weighted_squares"),
        )
    )
    line_window = Window.partitionBy("policy_type")
    weight = col("premium").cast("double")
    state_ratio = col("loss_ratio")
    line_ratio = col("line_ratio")
    line_weight = F.sum(weight).over(line_window)
    within_var = safe_divide(
        F.sum(col("weighted_squares") - weight * state_ratio**2).over(line_window),
        F.sum(col("policy_rows") - 1).over(line_window),
    )
    degrees_of_freedom = nullif(F.count("*").over(line_window) - 1, lit(0))
    between_var = safe_divide(
        F.sum(weight * (state_ratio - line_ratio) ** 2).over(line_window)
        - degrees_of_freedom * within_var,
        line_weight - F.sum(weight**2).over(line_window) / line_weight,
    )
    credibility = when(
        between_var > 0, weight / (weight + greatest(within_var, lit(0)) / between_var)
    )
    return (
        state_totals.withColumn("loss_ratio", safe_divide("paid", "premium"))
        .withColumn(
            "line_ratio",
            safe_divide(
                F.sum("paid").over(line_window), F.sum("premium").over(line_window)
            ),
        )
        .withColumn("credibility", or_zero(credibility))
        .withColumn(
            "credible_ratio",
            line_ratio + col("credibility") * (state_ratio - line_ratio),
        )
        .drop("weighted_squares")
    )


def loss_layers(
    claims: DataFrame, attachments: Sequence[int] = LAYER_ATTACHMENTS
) -> DataFrame:
    """Allocate settled payouts to excess-of-loss layers by filing year.

    A layer covers the part of each claim between its attachment point and the next, so a year's
    layers sum to its payouts above the lowest attachment point.
    """
    attachments = sorted(set(attachments))
    layers = explode_records(
        {"attachment": attachment, "exhaustion": exhaustion}
        for attachment, exhaustion in zip_longest(attachments, attachments[1:])
    )
    paid = col("settlement_amount")
    return (
        claims.filter(labels.is_settled() & (paid > attachments[0]))
        .select(year("claim_date").alias("filing_year"), paid, layers)
        .filter(paid > col("attachment"))
        .groupBy("filing_year", "attachment", "exhaustion")
        .agg(
            F.count("*").alias("claims_in_layer"),
            total(least(paid, "exhaustion") - col("attachment")).alias("layer_paid"),
        )
        .withColumn(
            "share_of_year",
            safe_divide(
                "layer_paid",
                F.sum("layer_paid").over(Window.partitionBy("filing_year")),
            ),
        )
    )


def catastrophe_events(
    claims: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Detect surges in daily claim counts by category and group nearby surge days into events.

    Pricing spreads catastrophe losses, such as storm damage, over many years. A day's baseline is
    the mean count for the same weekday in the surrounding weeks, which accounts for day-of-week
    effects, seasonality and portfolio growth. A day with no claims in its baseline window is
    treated as a placeholder date and excluded. ``start_date`` and ``end_date`` optionally limit the
    date range.
    """
    measures = {"claims": lit(1), "amount": col("claim_amount")}
    daily_totals = sum_by(
        claims.filter(all_not_null("claim_date")),
        ["claim_category", "claim_date"],
        measures,
    )
    # Use range frames so that days without claims count as 0 without needing a date spine.
    claim_date = col("claim_date")
    window_days = 7 * BASELINE_WEEKS_EITHER_SIDE
    weekday_window = Window.partitionBy(
        "claim_category", dayofweek(claim_date)
    ).orderBy(unix_date(claim_date))
    preceding = weekday_window.rangeBetween(-window_days, -1)
    following = weekday_window.rangeBetween(1, window_days)
    frame_counts = [F.sum("claims").over(frame) for frame in (preceding, following)]
    # An empty frame is assumed to be outside the data's date range and is excluded from the mean.
    baseline_weeks = BASELINE_WEEKS_EITHER_SIDE * sum(
        count.isNotNull().cast("int") for count in frame_counts
    )
    claim_count = col("claims")
    baseline = col("usual")
    category_window = Window.partitionBy("claim_category").orderBy(claim_date)
    days_since_surge = datediff(claim_date, lag(claim_date).over(category_window))
    return (
        daily_totals.withColumn(
            "usual", safe_divide(sum(map(or_zero, frame_counts)), baseline_weeks)
        )
        .filter(claim_date.between(start_date or claim_date, end_date or claim_date))
        .filter(
            (claim_count >= 2 * baseline)
            & (claim_count - baseline > SURGE_DEVIATIONS * sqrt(baseline + 1))
        )
        .withColumn("follows_gap", days_since_surge > EVENT_GAP_DAYS)
        .withColumn("event", count_if("follows_gap").over(category_window))
        .groupBy("claim_category", "event")
        .agg(
            F.min(claim_date).alias("first_day"),
            F.max(claim_date).alias("last_day"),
            F.sum(claim_count).alias("claims"),
            F.sum(baseline).alias("usual_claims"),
            sum_or_zero("amount").alias("claimed_amount"),
        )
        .drop("event")
    )
