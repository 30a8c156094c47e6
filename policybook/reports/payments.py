"""Premium collection reports: ledgers, failed payments and customer retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    lit,
    trunc,
    unix_date,
    when,
    year,
)

from policybook.functions import labels
from policybook.functions.logic import all_not_null
from policybook.functions.money import MONEY_TOTAL_TYPE, safe_divide, sum_or_zero
from policybook.functions.numbers import floor_div
from policybook.functions.sketches import estimate_distinct_count, build_distinct_sketch
from policybook.operators.frames import explode_records
from policybook.operators.joins import skew_safe_join
from policybook.operators.windows import (
    ordered_window,
    running_count,
    running_min,
    running_sum,
)
from policybook.plans.staging import Book

POLICY_YEAR_DAYS = 365

_LEDGER_COLUMNS = (
    "transaction_id",
    "policy_id",
    "transaction_date",
    "transaction_amount",
)


def ledger(transactions: DataFrame) -> DataFrame:
    """Return each completed transaction with its policy's running total of net premium."""
    entries = (
        transactions.filter(labels.is_completed()).select(*_LEDGER_COLUMNS).dropna()
    )
    balances = ordered_window(
        entries,
        ["policy_id"],
        ["transaction_date", "transaction_id"],
        {
            "balance": running_sum(col("transaction_amount")),
            "entries_so_far": running_count(),
        },
    )
    balance = col("balance").cast(MONEY_TOTAL_TYPE).alias("running_net_premium")
    return balances.select(*_LEDGER_COLUMNS, balance, "entries_so_far")


def failure_recovery(transactions: DataFrame) -> DataFrame:
    """Each failed premium payment with the first day, from its own on, that its policy paid.

    A policy's payments are read backwards in time, remembering the last completed one seen, so
    failures are never paired with all the payments that follow them.
    """
    payment_date = col("transaction_date")
    has_policy_and_date = all_not_null("policy_id", "transaction_date")
    payments = transactions.filter(
        labels.is_premium_payment()
        & (labels.is_failed() | (labels.is_completed() & has_policy_and_date))
    ).select(
        *_LEDGER_COLUMNS,
        labels.is_failed().alias("failed"),
        (-unix_date(payment_date)).alias("latest_first"),
    )
    completed_date = when(~col("failed"), payment_date)
    days_to_recover = datediff("recovered_on", payment_date)
    return (
        ordered_window(
            payments,
            ["policy_id"],
            ["latest_first"],
            {"recovered_on": running_min(completed_date)},
        )
        .filter("failed")
        .select(
            *_LEDGER_COLUMNS,
            "recovered_on",
            days_to_recover.alias("days_to_recover"),
            coalesce(days_to_recover <= 30, lit(False)).alias("recovered_in_30_days"),
        )
    )


def cohort_retention(book: Book) -> DataFrame:
    """Return the share of policies that paid premium, by start-year cohort and policy year."""
    policy_starts = (
        book.policies.filter(all_not_null("policy_id", "policy_start_date"))
        .groupBy("policy_id")
        .agg(F.min("policy_start_date").alias("started_on"))
    )
    start_year = year("started_on").alias("start_year")
    cohorts = policy_starts.groupBy(start_year).agg(count("*").alias("cohort_policies"))

    days_since_start = datediff("transaction_date", "started_on")
    policy_year = (
        floor_div(days_since_start, POLICY_YEAR_DAYS).cast("int").alias("policy_year")
    )
    cohort_payments = (
        skew_safe_join(_completed_payments(book), policy_starts, "policy_id", "inner")
        .filter(days_since_start >= 0)
        .groupBy("policy_id", start_year, policy_year)
        .agg(F.sum("transaction_amount").alias("paid"))
        .groupBy("start_year", "policy_year")
        .agg(
            count("*").alias("paying_policies"),
            sum_or_zero("paid").alias("premium_paid"),
        )
    )
    # Safe to broadcast: there is only one cohort per calendar year.
    return cohort_payments.join(broadcast(cohorts), "start_year").select(
        "start_year",
        "policy_year",
        "cohort_policies",
        "paying_policies",
        safe_divide("paying_policies", "cohort_policies").alias("retention"),
        "premium_paid",
    )


def paying_customers(book: Book) -> DataFrame:
    """Estimate distinct paying customers per line of business by month, by year and overall.

    Distinct-count sketches are built once at the monthly grain and merged for longer periods.
    """
    policyholders = (
        book.policies.filter(all_not_null("customer_id"))
        .groupBy("policy_id", "customer_id", "policy_type")
        .count()
    )
    monthly_sketches = (
        skew_safe_join(_completed_payments(book), policyholders, "policy_id", "inner")
        .groupBy("policy_type", trunc("transaction_date", "month").alias("month"))
        .agg(
            F.sum("count").alias("payments"),
            build_distinct_sketch("customer_id").alias("customers"),
        )
    )
    periods = explode_records(
        [
            {"grain": "month", "period_start": col("month")},
            {"grain": "year", "period_start": trunc("month", "year")},
            {"grain": "all", "period_start": None},
        ]
    )
    return (
        monthly_sketches.select("*", periods)
        .groupBy("grain", "period_start", "policy_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            estimate_distinct_count("customers").alias("approx_customers"),
        )
    )


def _completed_payments(book: Book) -> DataFrame:
    payments = book.transactions.filter(
        labels.is_premium_payment() & labels.is_completed()
    )
    return payments.filter(all_not_null("policy_id", "transaction_date"))
