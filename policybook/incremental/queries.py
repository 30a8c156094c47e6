"""Entry points for incremental loads and history.

``source`` holds the raw tables and change logs. Rerunning a job with the same ``target`` warehouse
resumes from the stored state.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policybook.incremental import history, summary, transactions
from policybook.incremental.changelog import TrackedTable, iter_update_batches
from policybook.plans.staging import Book
from policybook.sources.schemas import CLAIMS
from policybook.sources.tables import read_table
from policybook.sources.warehouse import Warehouse

LOAD_CUTOFFS = (date(2025, 1, 1), date(2025, 10, 1))
FIRST_MONTH_END = date(2025, 6, 30)
LAST_MONTH_END = date(2026, 6, 30)

CURRENT_CLAIMS = TrackedTable("current_claims", CLAIMS)


def transactions_incremental_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Merge transactions incrementally, keeping the latest version of each."""
    warehouse = Warehouse(spark, target)
    raw = read_table(spark, source, "raw_transactions")
    transactions.merge_loads(
        warehouse, raw, Book.from_source(spark, source).policies, cutoffs
    )
    return transactions.current_transactions(warehouse.snapshot())


def claims_upsert(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Initialize the claims table if needed and merge its change log in batches by arrival."""
    warehouse = Warehouse(spark, target)
    if CURRENT_CLAIMS.name not in warehouse.snapshot():
        claims = Book.from_source(spark, source).claims
        warehouse.publish(CURRENT_CLAIMS.name, CURRENT_CLAIMS.starting_rows(claims))
    changelog = read_table(spark, source, "claim_updates")
    if backlog := CURRENT_CLAIMS.backlog(warehouse.snapshot(), changelog):
        for updates in iter_update_batches(backlog.updates, batches):
            with warehouse.transaction() as changes:
                CURRENT_CLAIMS.apply(changes, updates)
        with warehouse.transaction() as changes:
            changes.progress.update(backlog.progress)
    return CURRENT_CLAIMS.read(warehouse.snapshot())


def policy_summary_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the stored policy summary from the policy and claim change logs."""
    warehouse = Warehouse(spark, target)
    book = Book.from_source(spark, source)
    summary.initialize_summary(warehouse, book)
    summary.refresh_summary(
        warehouse,
        book,
        read_table(spark, source, "policy_updates"),
        read_table(spark, source, "claim_updates"),
    )
    return warehouse.read(summary.SUMMARY_TABLE)


def policy_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 table of every policy version and its validity period."""
    versions = history.build_policy_history(read_table(spark, source, "policy_updates"))
    return Warehouse(spark, target).publish("policy_history", versions)


def claims_policy_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Join each claim to its policy's status and coverage as of the filing date."""
    claims = Book.from_source(spark, source).claims
    return history.join_policy_as_of_filing(
        claims, read_table(spark, source, "policy_updates")
    )


def active_policies_month_end(
    spark: SparkSession,
    source: str,
    first: date = FIRST_MONTH_END,
    last: date = LAST_MONTH_END,
) -> DataFrame:
    """Return the active policy count and premium at each month end, by line of business."""
    return history.summarize_active_by_month_end(
        read_table(spark, source, "policy_updates"), first, last
    )


def premium_bridge(
    spark: SparkSession,
    source: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Break down each month's change in in-force premium into gained, repriced and lost amounts."""
    return history.premium_bridge(
        read_table(spark, source, "policy_updates"), first, last
    )
