"""Policy history and point-in-time views derived from the policy change log."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    date_format,
    explode,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    split,
    struct,
    to_date,
    transform,
    trunc,
    when,
)

from policybook.functions import labels
from policybook.functions.logic import all_not_null
from policybook.functions.money import or_zero, sum_or_zero
from policybook.incremental.changelog import CHANGE_ORDER_COLUMNS, get_latest_changes
from policybook.operators.frames import explode_records, union_all
from policybook.operators.windows import (
    next_row,
    ordered_window,
    previous_row,
    running_max,
    running_sum,
)

# A change to any of these starts a new version of the policy.
VERSIONED_COLUMNS = (
    "customer_id",
    "policy_status",
    "coverage_amount",
    "annual_premium",
)


def build_policy_history(policy_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per policy version and its validity period.

    No-op updates extend the current version. A delete closes it, and a later update opens a new
    one.
    """
    updates = policy_updates.select(
        "policy_id",
        *CHANGE_ORDER_COLUMNS,
        when(~labels.is_delete(), struct(*VERSIONED_COLUMNS)).alias("terms"),
    )
    version_changes = ordered_window(
        get_latest_changes(updates, "policy_id", "changed_at"),
        ["policy_id"],
        ["changed_at"],
        {"previous": previous_row("terms")},
        like=updates,
    ).filter(~col("terms").eqNullSafe(col("previous.terms")))

    is_version = col("terms").isNotNull()
    numbered = ordered_window(
        version_changes,
        ["policy_id"],
        ["changed_at"],
        {
            "version_number": running_sum(is_version.cast("int")),
            "next": next_row("changed_at"),
        },
        like=updates,
    )
    return numbered.filter(is_version).select(
        "policy_id",
        "version_number",
        "terms.*",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def join_policy_as_of_filing(claims: DataFrame, policy_updates: DataFrame) -> DataFrame:
    """Join each claim to its policy's status and coverage as of the end of the filing date.

    The as-of join unions claims and updates into one timeline per policy and forward-fills the
    latest update. This avoids joining each claim to all of its policy's updates.
    """
    was_active = (~labels.is_delete() & labels.is_active()).alias("was_active")
    updates = policy_updates.select(
        "policy_id",
        to_date("changed_at").alias("day"),
        struct(
            *CHANGE_ORDER_COLUMNS, "policy_status", "coverage_amount", was_active
        ).alias("update"),
    )
    filings = claims.select("policy_id", col("claim_date").alias("day"), "claim_id")
    latest_update = {"then": running_max(col("update"))}
    timeline = ordered_window(
        union_all([updates, filings]), ["policy_id"], ["day"], latest_update
    )
    return timeline.filter(col("update").isNull()).select(
        "claim_id",
        "policy_id",
        col("day").alias("claim_date"),
        "then.update_id",
        "then.policy_status",
        "then.coverage_amount",
        "then.was_active",
    )


def summarize_active_by_month_end(
    policy_updates: DataFrame, start: date, end: date
) -> DataFrame:
    """Count active policies and sum their premium by policy type at each month end in the period."""
    last_month = _month_start(end)
    next_change_month = lead("month").over(
        Window.partitionBy("policy_id").orderBy("month")
    )
    active_periods = (
        _get_monthly_snapshots(policy_updates, _month_start(start), last_month)
        .withColumn("until", coalesce(add_months(next_change_month, -1), last_month))
        .filter("in_force")
        .groupBy("policy_type", "month", "until")
        .agg(count("*").alias("policies"), F.sum("annual_premium").alias("premium"))
    )
    return (
        _explode_month_ends(active_periods, col("until"))
        .groupBy("month_end", "policy_type")
        .agg(
            F.sum("policies").alias("active_policies"),
            sum_or_zero("premium").alias("active_premium"),
        )
    )


def premium_bridge(
    policy_updates: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Reconcile opening to closing in-force premium by month and line of business.

    Premium is gained when a policy comes into force in the line, lost when it leaves, and repriced
    when it remains with a different premium: opening + gained + repriced - lost = closing. Every
    month with a change in the log is included, unless ``start`` or ``end`` narrows the period.
    """
    # Safe to collect: there is at most one row per calendar month.
    month_rows = (
        policy_updates.select(date_format("changed_at", "yyyy-MM-01"))
        .distinct()
        .collect()
    )
    months = split(lit(" ".join(month for (month,) in month_rows)), " ").try_cast(
        "array<date>"
    )
    first_month = _month_start(start) if start else array_min(months)
    last_month = _month_start(end) if end else array_max(months)
    snapshots = _get_monthly_snapshots(
        policy_updates, add_months(first_month, -1), last_month
    )
    line_premium = struct("policy_type", or_zero("annual_premium").alias("premium"))
    changes = snapshots.withColumn(
        "now", when(col("in_force"), line_premium)
    ).withColumn(
        "before", lag("now").over(Window.partitionBy("policy_id").orderBy("month"))
    )
    current, previous = col("now"), col("before")
    is_retained = all_not_null("now", "before") & current.policy_type.eqNullSafe(
        previous.policy_type
    )
    entries = explode_records(
        [
            {
                "holding": current,
                "sign": 1,
                "kind": when(is_retained, "repriced").otherwise("gained"),
            },
            {
                "holding": previous,
                "sign": -1,
                "kind": when(is_retained, "repriced").otherwise("lost"),
            },
        ]
    )
    movements = (
        changes.select("month", entries)
        .filter(all_not_null("holding"))
        .groupBy("holding.policy_type", "month", "kind")
        .agg(F.sum(col("sign") * col("holding.premium")).alias("amount"))
    )
    amount = col("amount")
    is_prior_month = last_day("month") < col("month_end")

    def sum_current_month(kind: str) -> Column:
        return sum_or_zero(when(~is_prior_month & (col("kind") == kind), amount))

    from_month = greatest("month", first_month)
    report_months = F.filter(
        months, lambda month: month.between(from_month, last_month)
    )
    return (
        movements.withColumn("month_end", explode(transform(report_months, last_day)))
        .groupBy("month_end", "policy_type")
        .agg(
            sum_or_zero(when(is_prior_month, amount)).alias("opening_premium"),
            sum_current_month("gained").alias("gained_premium"),
            sum_current_month("repriced").alias("repriced_premium"),
            (-sum_current_month("lost")).alias("lost_premium"),
            sum_or_zero(amount).alias("closing_premium"),
        )
    )


def _get_monthly_snapshots(
    policy_updates: DataFrame, first_month: Column, last_month: Column
) -> DataFrame:
    """Return each policy's latest update per month, clamping earlier months to ``first_month``.

    At most one row per policy and month remains, which bounds downstream window partitions.
    """
    month = greatest(trunc(to_date("changed_at"), "month"), first_month)
    updates = policy_updates.select(
        "policy_id",
        month.alias("month"),
        *CHANGE_ORDER_COLUMNS,
        "policy_type",
        "annual_premium",
        (~labels.is_delete() & labels.is_active()).alias("in_force"),
    )
    return get_latest_changes(
        updates.filter(col("month") <= last_month), "policy_id", "month"
    )


def _explode_month_ends(df: DataFrame, last_month: Column) -> DataFrame:
    """Explode each row into one row per ``month_end`` from its ``month`` through ``last_month``."""
    month_offsets = sequence(lit(0), months_between(last_month, "month").cast("int"))
    exploded = df.withColumn("months_on", explode(month_offsets))
    return exploded.withColumn("month_end", last_day(add_months("month", "months_on")))


def _month_start(day: date) -> Column:
    return lit(day.replace(day=1))
