"""Entry points for the standard metric queries.

``source`` is a directory of raw tables, or a warehouse whose marts have been built.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from policybook.functions.dates import TIME_GRAINS
from policybook.metrics import slicing
from policybook.metrics.definitions import CLAIM_MODEL, METRIC_TIME, METRICS
from policybook.operators.frames import union_all
from policybook.plans.marts import open_marts
from policybook.sources.warehouse import Warehouse

_UNDERWRITING_METRICS = (
    "total_annual_premium",
    "total_settlement_amount",
    "loss_ratio",
)


def metric_query(
    spark: SparkSession,
    source: str,
    metrics: Sequence[str] = tuple(METRICS),
    dimensions: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each metric by each dimension, defaulting to all basic dimensions it supports."""
    if dimensions is None:
        requests = slicing.list_metric_requests(metrics)
    else:
        requests = [
            (metric, dimension) for metric in metrics for dimension in dimensions
        ]
    return slicing.compute_metric_requests(open_marts(spark, source), requests)


def metric_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute all eight metrics for the whole book of business."""
    return _run_metric_query(spark, source, list(METRICS))


def metric_policy_count(spark: SparkSession, source: str) -> DataFrame:
    """Count all policies."""
    return _run_metric_query(spark, source, ["policy_count"])


def metric_active_policies(spark: SparkSession, source: str) -> DataFrame:
    """Count active policies."""
    return _run_metric_query(spark, source, ["active_policies"])


def metric_claim_count(spark: SparkSession, source: str) -> DataFrame:
    """Count all filed claims."""
    return _run_metric_query(spark, source, ["claim_count"])


def metric_settled_claims(spark: SparkSession, source: str) -> DataFrame:
    """Count settled claims."""
    return _run_metric_query(spark, source, ["settled_claims"])


def metric_total_annual_premium(spark: SparkSession, source: str) -> DataFrame:
    """Sum the annual written premium."""
    return _run_metric_query(spark, source, ["total_annual_premium"])


def metric_total_settlement_amount(spark: SparkSession, source: str) -> DataFrame:
    """Sum the payouts on settled claims."""
    return _run_metric_query(spark, source, ["total_settlement_amount"])


def metric_average_settlement_time(spark: SparkSession, source: str) -> DataFrame:
    """Compute the average days to settlement for settled claims."""
    return _run_metric_query(spark, source, ["average_time_to_claim_settlement"])


def metric_loss_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Compute the loss ratio for the whole book of business."""
    return _run_metric_query(spark, source, ["loss_ratio"])


def slice_by_policy_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Compute policy count, premium, payouts and loss ratio by policy type and status."""
    metrics = ["policy_count", *_UNDERWRITING_METRICS]
    return _run_metric_query(
        spark, source, metrics, "policy__policy_type", "policy__policy_status"
    )


def slice_by_customer_attribute(spark: SparkSession, source: str) -> DataFrame:
    """Compute policy count and premium by customer segment and age band."""
    metrics = ["policy_count", "total_annual_premium"]
    return _run_metric_query(
        spark, source, metrics, "policy__customer_segment", "policy__age_band"
    )


def slice_by_claim_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Count claims by category and status."""
    dimensions = [
        "claim__claim_category",
        "claim__claim_status",
        "claim__is_settled_claim",
    ]
    return _run_metric_query(
        spark, source, ["claim_count", "settled_claims"], *dimensions
    )


def slice_filtered_metric(spark: SparkSession, source: str) -> DataFrame:
    """Count active policies by state, omitting states that have none."""
    return _run_metric_query(spark, source, ["active_policies"], "policy__state_code")


def slice_claims_by_policy(spark: SparkSession, source: str) -> DataFrame:
    """Compute average claim settlement time by policy type and policyholder state."""
    metrics = ["average_time_to_claim_settlement"]
    return _run_metric_query(
        spark, source, metrics, "policy__policy_type", "policy__state_code"
    )


def slice_by_date(spark: SparkSession, source: str) -> DataFrame:
    """Compute claim metrics by settlement date; open claims are grouped under null."""
    metrics = ["claim_count", "settled_claims", "average_time_to_claim_settlement"]
    return _run_metric_query(spark, source, metrics, "claim__settlement_date")


def slice_by_default_time(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate policies by start date and claims by filing date on one axis, at every grain."""
    metrics = ["policy_count", *_UNDERWRITING_METRICS, "claim_count"]
    dimensions = [f"{METRIC_TIME}__{grain}" for grain in TIME_GRAINS]
    return slicing.query_by_each_dimension(
        open_marts(spark, source), metrics, dimensions
    ).select(
        substring_index("dimension", "__", -1).alias("grain"),
        col("dimension_value").cast("date").alias(METRIC_TIME),
        *metrics,
    )


def slice_by_entity(spark: SparkSession, source: str) -> DataFrame:
    """Compute all metrics per customer and per policy, and the claim metrics per claim."""
    marts = open_marts(spark, source)
    claim_metrics = [
        name for name, metric in METRICS.items() if metric.model is CLAIM_MODEL
    ]
    slices = [
        slicing.query_by_each_dimension(marts, list(METRICS), ["customer", "policy"]),
        slicing.query_by_each_dimension(marts, claim_metrics, ["claim"]),
    ]
    return union_all(slices).select(
        col("dimension").alias("entity"),
        col("dimension_value").cast("bigint").alias("entity_id"),
        *METRICS,
    )


def policy_metric_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish policy metrics by policy type, state, segment and age band, with all subtotals."""
    metrics = ["policy_count", "active_policies", *_UNDERWRITING_METRICS]
    columns = ("policy_type", "state_code", "customer_segment", "age_band")
    cube = slicing.query_cube(
        open_marts(spark, source), metrics, [f"policy__{c}" for c in columns]
    )
    cube = cube.fillna({"active_policies": 0})
    return Warehouse(spark, target).publish("policy_metric_cube", cube)


def _run_metric_query(
    spark: SparkSession, source: str, metrics: Sequence[str], *group_by: str
) -> DataFrame:
    return slicing.query_metrics(open_marts(spark, source), metrics, group_by)
