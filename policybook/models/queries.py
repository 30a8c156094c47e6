"""Entry points for the models. ``source`` is a directory of raw tables and change logs.

Each trained model writes its results, holdout metrics, parameters and fitted pipeline to the
``target`` warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policybook.functions.dates import VALUATION_DATE
from policybook.models import (
    anomalies,
    forecast,
    identity,
    intervals,
    predictions,
    relativities,
    segments,
    workflow,
)
from policybook.models.evaluation import publish
from policybook.plans.marts import open_marts
from policybook.plans.staging import Book
from policybook.sources.tables import read_table
from policybook.sources.warehouse import Warehouse


def claim_frequency_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each policy's first-year claim count."""
    fit_result = predictions.claim_frequency(Book.from_source(spark, source))
    return publish(Warehouse(spark, target), "claim_frequency", fit_result)


def claim_payout_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each claim's final payout, accounting for denials."""
    fit_result = predictions.claim_payout(Book.from_source(spark, source))
    return publish(Warehouse(spark, target), "claim_payout", fit_result)


def settlement_time_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict how many days each claim takes to settle."""
    fit_result = predictions.settlement_time(Book.from_source(spark, source))
    return publish(Warehouse(spark, target), "settlement_time", fit_result)


def policy_lapse_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = VALUATION_DATE,
) -> DataFrame:
    """Predict the lapse probability of each active policy."""
    updates = read_table(spark, source, "policy_updates")
    fit_result = predictions.policy_lapse(
        Book.from_source(spark, source), updates, as_of
    )
    return publish(Warehouse(spark, target), "policy_lapse", fit_result)


def customer_clusters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster customers into six segments by their policy and claim totals."""
    fit_result = segments.cluster_customers(open_marts(spark, source))
    return publish(Warehouse(spark, target), "customer_clusters", fit_result)


def claim_volume_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    year: int = VALUATION_DATE.year,
) -> DataFrame:
    """Forecast a year of daily claim counts per category, alongside the actual counts."""
    fit_result = forecast.forecast_claim_volumes(
        Book.from_source(spark, source).claims, year
    )
    return publish(Warehouse(spark, target), "claim_volume_forecast", fit_result)


def claim_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank claims by how anomalous their amount, timing and policy history are."""
    return anomalies.anomaly_scores(Book.from_source(spark, source))


def claim_outcome_probabilities(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probabilities of settlement and denial for each open claim status."""
    return workflow.outcome_probabilities(read_table(spark, source, "claim_updates"))


def loss_ratio_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 95% confidence interval for the loss ratio of each line of business."""
    return intervals.loss_ratio_intervals(open_marts(spark, source))


def rating_relativities(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the separate effects of line of business, age band and state on the loss ratio."""
    return relativities.rating_relativities(open_marts(spark, source))


def customer_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customer ids that likely belong to the same person."""
    return identity.find_duplicate_groups(Book.from_source(spark, source).customers)
