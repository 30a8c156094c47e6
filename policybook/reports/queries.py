"""Entry points for the reports.

``source`` is a directory of source tables, or a warehouse built from CSV files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policybook.functions.dates import REPORT_START_DATE, VALUATION_DATE
from policybook.plans.marts import open_marts
from policybook.plans.staging import Book
from policybook.reports import (
    claims,
    payments,
    portfolio,
    pricing,
    reserving,
    underwriting,
)
from policybook.sources.tables import read_table


def loss_ratio_by_policy_type(spark: SparkSession, source: str) -> DataFrame:
    """Compute the ratio of settled payouts to written premium for each line of business."""
    return portfolio.loss_ratio_by_type(open_marts(spark, source))


def active_policy_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count active policies by line of business, with a grand total."""
    return portfolio.active_policy_rollup(open_marts(spark, source))


def settlement_time_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Summarize days to settlement for settled claims, by category and overall."""
    return portfolio.settlement_time_rollup(open_marts(spark, source))


def customer_360(spark: SparkSession, source: str) -> DataFrame:
    """List every customer with policy, claim and transaction totals and a loss ratio."""
    return portfolio.customer_360(open_marts(spark, source))


def loss_ratio_by_premium_basis(spark: SparkSession, source: str) -> DataFrame:
    """Compare loss ratios on written and collected premium, by line of business and start year."""
    return portfolio.loss_ratio_by_premium_basis(open_marts(spark, source))


def slice_by_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate policies, claims and transactions by quarter and weekend flag."""
    return portfolio.facts_by_calendar(
        open_marts(spark, source), ["year_quarter", "is_weekend"]
    )


def calendar_activity(spark: SparkSession, source: str) -> DataFrame:
    """List every calendar day with its date attributes and activity totals."""
    return portfolio.calendar_activity(open_marts(spark, source))


def earned_loss_ratio_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Compute the monthly loss ratio of first-year policies on daily pro rata earned premium."""
    return underwriting.earned_loss_ratio(Book.from_source(spark, source))


def top_loss_customers(spark: SparkSession, source: str) -> DataFrame:
    """List the ten customers with the highest payouts in each state."""
    return underwriting.top_loss_customers(Book.from_source(spark, source))


def loss_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cumulative share of payouts by policy percentile, highest payouts first."""
    return underwriting.loss_concentration(Book.from_source(spark, source))


def coverage_exhaustion(spark: SparkSession, source: str) -> DataFrame:
    """List policies whose payouts reached their coverage limit, with the exhaustion date."""
    return underwriting.coverage_exhaustion(Book.from_source(spark, source))


def product_holding_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often customers hold each pair of lines of business."""
    return underwriting.holding_pairs(Book.from_source(spark, source).policies)


def credibility_loss_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Compute credibility-weighted loss ratios by line of business and state."""
    return pricing.credibility_loss_ratios(open_marts(spark, source))


def excess_of_loss_layers(spark: SparkSession, source: str) -> DataFrame:
    """Split each filing year's payouts into reinsurance layers."""
    return pricing.loss_layers(Book.from_source(spark, source).claims)


def catastrophe_events(
    spark: SparkSession,
    source: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Detect catastrophe events, such as storms, from surges in a category's claim counts."""
    return pricing.catastrophe_events(
        Book.from_source(spark, source).claims, first, last
    )


def claim_development_triangle(
    spark: SparkSession, source: str, year: int = VALUATION_DATE.year
) -> DataFrame:
    """Build the paid loss triangle by category, filing year and development year."""
    return reserving.development_triangle(Book.from_source(spark, source).claims, year)


def chain_ladder_reserves(
    spark: SparkSession, source: str, year: int = VALUATION_DATE.year
) -> DataFrame:
    """Project ultimate losses and reserves for each category and filing year."""
    return reserving.chain_ladder(claim_development_triangle(spark, source, year), year)


def open_claim_backlog(
    spark: SparkSession,
    source: str,
    first: date = REPORT_START_DATE,
    last: date = VALUATION_DATE,
) -> DataFrame:
    """Compute the count, value and age of open claims at the end of each day."""
    return claims.open_backlog(Book.from_source(spark, source).claims, first, last)


def claim_metric_trends(
    spark: SparkSession,
    source: str,
    first: date = REPORT_START_DATE,
    last: date = VALUATION_DATE,
) -> DataFrame:
    """Count daily claims by line of business, with rolling, year-to-date and prior-year metrics."""
    return claims.filing_trends(Book.from_source(spark, source), first, last)


def settlement_time_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact median and tail percentiles of settlement time by category and filing year."""
    return claims.settlement_percentiles(Book.from_source(spark, source).claims)


def settlement_survival_curve(
    spark: SparkSession, source: str, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Estimate the share of claims still open by days since filing."""
    return claims.survival_curve(Book.from_source(spark, source).claims, as_of)


def approx_claim_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of claim amounts in each category."""
    return claims.amount_quantiles(Book.from_source(spark, source).claims)


def claim_status_durations(spark: SparkSession, source: str) -> DataFrame:
    """Summarize claim status transitions and the time spent in the preceding status."""
    return claims.status_durations(read_table(spark, source, "claim_updates"))


def double_filed_claims(spark: SparkSession, source: str) -> DataFrame:
    """List claims that are suspected duplicate filings of the same loss."""
    return claims.find_duplicate_filings(Book.from_source(spark, source).claims)


def policy_ledger(spark: SparkSession, source: str) -> DataFrame:
    """List every completed transaction with its policy's running net premium."""
    return payments.ledger(Book.from_source(spark, source).transactions)


def failed_payment_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Find for each failed premium payment when its policy next paid."""
    return payments.failure_recovery(Book.from_source(spark, source).transactions)


def payment_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of policies still paying, by start-year cohort and policy year."""
    return payments.cohort_retention(Book.from_source(spark, source))


def approx_paying_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct paying customers per line of business by month, by year and overall."""
    return payments.paying_customers(Book.from_source(spark, source))
