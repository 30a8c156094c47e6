"""Entry points that load, stage and build the warehouse.

``source`` is the input directory and ``target`` is the output warehouse. Without a target, a job
writes to a new warehouse under the cluster's shared directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from policybook.plans import build, certification, extract
from policybook.plans.marts import DerivedMarts, open_marts
from policybook.plans.staging import Book, describe_views, stage, typed_records
from policybook.sources import tables
from policybook.sources.schemas import (
    CLAIMS,
    CUSTOMERS,
    FEEDS,
    POLICIES,
    TRANSACTIONS,
    Feed,
)
from policybook.sources.warehouse import Warehouse


def book_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    steps: Sequence[str] = build.BUILD_STEPS,
    strict: bool = False,
) -> DataFrame:
    """Build raw tables, views, marts and check results from CSV files, and return a report."""
    return build.build_from_csv(Warehouse(spark, target), source, steps, strict)


def extract_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load CSV files into the four raw tables, and report record counts per file."""
    with Warehouse(spark, target).transaction() as txn:
        extract.load_feeds(txn, source)
    return extract.load_report(txn)


def stg_customers(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the customer CSV files and publish their typed view."""
    return _stage_csv_feed(spark, source, target, CUSTOMERS, strict)


def stg_policies(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the policy CSV files and publish their typed view."""
    return _stage_csv_feed(spark, source, target, POLICIES, strict)


def stg_claims(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the claim CSV files and publish their typed view."""
    return _stage_csv_feed(spark, source, target, CLAIMS, strict)


def stg_transactions(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the transaction CSV files and publish their typed view."""
    return _stage_csv_feed(spark, source, target, TRANSACTIONS, strict)


def staging_views(spark: SparkSession, source: str) -> DataFrame:
    """Publish the four staging views over the raw tables, and list the columns they expose."""
    return describe_views(Book.from_source(spark, source).publish_views())


def marts_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the six marts from the raw tables, and return control totals for the stored data."""
    warehouse = Warehouse(spark, target)
    build.build_marts(warehouse, Book.from_source(spark, source))
    return build.control_totals(warehouse.snapshot())


def certified_book_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish marts from only the rows that pass every check, and summarize the rejected rows."""
    raw_tables = {
        feed: tables.read_table(spark, source, feed.raw_table) for feed in FEEDS
    }
    return certification.publish_certified(Warehouse(spark, target), raw_tables)


def table_scan(
    spark: SparkSession, source: str, name: str = "raw_policies"
) -> DataFrame:
    """Read one source table by name, with its declared schema."""
    return tables.read_table(spark, source, name)


def publish_view(spark: SparkSession, source: str, feed: Feed = CLAIMS) -> DataFrame:
    """Publish the staging view of one raw table, and read it back by name."""
    return tables.publish_view(Book.from_source(spark, source)[feed], feed.staging_view)


def publish_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = "fct_policies",
) -> DataFrame:
    """Rebuild one mart from the raw tables, overwrite it, and read it back by name."""
    with Warehouse(spark, target).transaction() as txn:
        DerivedMarts(Book.from_source(spark, source)).store(txn, [name])
    return txn.read(name)


def dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the customer dimension, which adds each customer's age band."""
    return publish_table(spark, source, target, "dim_customers")


def fct_policies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the policy fact, which flags active policies."""
    return publish_table(spark, source, target, "fct_policies")


def fct_claims(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the claim fact, which adds the policy's customer and flags settled claims."""
    return publish_table(spark, source, target, "fct_claims")


def fct_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the transaction fact, which adds the policy's customer and flags completed rows."""
    return publish_table(spark, source, target, "fct_transactions")


def fct_policy_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the policy summary, which adds customer attributes and claim and premium totals."""
    return publish_table(spark, source, target, "fct_policy_summary")


def policy_claim_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return counts and amounts of all claims and of settled claims per policy id."""
    return open_marts(spark, source).policy_totals("fct_claims")


def policy_premium_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum completed payments, adjustments and net premium collected per policy id."""
    return open_marts(spark, source).policy_totals("fct_transactions")


def _stage_csv_feed(
    spark: SparkSession, source: str, target: str | None, feed: Feed, strict: bool
) -> DataFrame:
    with Warehouse(spark, target).transaction() as txn:
        extract.load_feeds(txn, source, [feed])
        typed_df = typed_records(txn.read(feed.raw_table), feed)
        extract.quarantine_unreadable(txn, {feed: typed_df}, strict)
    return tables.publish_view(stage(txn.read(feed.raw_table), feed), feed.staging_view)
