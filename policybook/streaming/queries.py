"""Entry points for the streaming jobs.

Each job reads the available files in ``source``, updates its tables in the ``target`` warehouse
and returns its cumulative result. Rerunning with the same target processes only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from policybook.functions import labels
from policybook.plans.staging import Book, stage
from policybook.sources.deliveries import stream_delivery
from policybook.sources.schemas import CLAIMS, TRANSACTIONS, Feed
from policybook.sources.tables import stream_table
from policybook.sources.warehouse import Warehouse
from policybook.streaming import claims, ingest, payments
from policybook.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_extract_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest incoming CSV files into typed tables and return a per-feed ingestion report."""
    warehouse = Warehouse(spark, target)
    lines = stream_delivery(spark, source, pace.files_per_batch)
    run_stream(warehouse, "extract_ingest", lines, ingest.ingest_files, pace)
    return ingest.ingest_report(warehouse.snapshot())


def stream_transaction_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming transactions and append them to a fact table."""
    warehouse = Warehouse(spark, target)
    handler = partial(
        payments.append_facts, policies=Book.from_source(spark, source).policies
    )
    transactions = _read_staged_stream(spark, source, TRANSACTIONS, pace)
    run_stream(warehouse, "transaction_facts", transactions, handler, pace)
    return warehouse.read(payments.TRANSACTION_EVENTS)


def stream_daily_premium(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate collected premium by day and line of business."""
    warehouse = Warehouse(spark, target)
    handler = partial(
        payments.add_daily_premium, policies=Book.from_source(spark, source).policies
    )
    transactions = _read_staged_stream(spark, source, TRANSACTIONS, pace)
    run_stream(warehouse, "daily_premium", transactions, handler, pace)
    return warehouse.read(payments.DAILY_PREMIUM)


def stream_failed_payment_episodes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track runs of failed premium payments, an early sign that a policy will lapse."""
    warehouse = Warehouse(spark, target)
    failures = _read_failed_payment_stream(spark, source, pace)
    run_stream(warehouse, "failure_episodes", failures, payments.merge_failures, pace)
    return payments.repeated_failures(warehouse.snapshot())


def stream_claims_after_failed_payment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join incoming claims to failed payments on the same policy in the preceding 30 days."""
    warehouse = Warehouse(spark, target)
    events = claims.filings_and_failures(
        _read_staged_stream(spark, source, CLAIMS, pace),
        _read_failed_payment_stream(spark, source, pace),
    )
    run_stream(
        warehouse, "claims_after_failure", events, claims.match_claims_to_failures, pace
    )
    return warehouse.read(claims.CLAIMS_AFTER_FAILURE)


def stream_loss_ratio(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the loss ratio by policy type as claims are settled, reopened, moved or deleted."""
    warehouse = Warehouse(spark, target)
    handler = partial(claims.update_loss_ratio, book=Book.from_source(spark, source))
    updates = stream_table(spark, source, "claim_updates", pace.files_per_batch)
    run_stream(warehouse, "loss_ratio", updates, handler, pace)
    return warehouse.read(claims.LOSS_RATIO)


def stream_quality_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate incoming claim updates and flag days on which more than 2% are invalid."""
    warehouse = Warehouse(spark, target)
    handler = partial(
        claims.check_updates, policies=Book.from_source(spark, source).policies
    )
    updates = stream_table(spark, source, "claim_updates", pace.files_per_batch)
    run_stream(
        warehouse, "quality_monitor", updates.filter(~labels.is_delete()), handler, pace
    )
    return warehouse.read(claims.DAILY_QUALITY)


def _read_staged_stream(
    spark: SparkSession, source: str, feed: Feed, pace: TriggerConfig
) -> DataFrame:
    return stage(
        stream_table(spark, source, feed.raw_table, pace.files_per_batch), feed
    )


def _read_failed_payment_stream(
    spark: SparkSession, source: str, pace: TriggerConfig
) -> DataFrame:
    return _read_staged_stream(spark, source, TRANSACTIONS, pace).filter(
        payments.is_payment_failure()
    )
