"""Entry points for warehouse governance jobs.

Jobs that need a persisted warehouse use the one at ``target``, first building it from the raw
tables in ``source`` if it does not exist.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policybook.governance import access, releases, retention, sql_access
from policybook.incremental.changelog import apply_changelog
from policybook.plans.build import store_book
from policybook.plans.marts import BOOK_MARTS, DerivedMarts, open_marts
from policybook.plans.staging import Book
from policybook.sources.schemas import CLAIMS, FEEDS, POLICIES, RAW_TABLES
from policybook.sources.scratch import run_concurrently
from policybook.sources.tables import read_table
from policybook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RETENTION_CUTOFF = date(2021, 1, 1)
GRANTS: access.Grants = {
    "head_office": access.UNRESTRICTED,
    "west": ("CA", "OR", "WA"),
    "coastal": ("CA", "FL", "NY"),
    "guest": (),
}


def warehouse_sql_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Register the warehouse's fourteen tables and views with Spark SQL and list their columns."""
    root = _prepare_warehouse(spark, source, target).root
    return sql_access.describe_tables(spark, sql_access.register_tables(spark, root))


def mart_release_diff(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report which mart keys would change if the policy and claim changelogs were applied."""
    report_warehouse = Warehouse(spark, target)
    book = Book.from_source(spark, source)
    updated_tables = {
        feed: apply_changelog(
            book[feed], read_table(spark, source, changelog_table), feed
        )
        for feed, changelog_table in (
            (POLICIES, "policy_updates"),
            (CLAIMS, "claim_updates"),
        )
    }
    builds = {
        f"{report_warehouse.root}/_published": book,
        f"{report_warehouse.root}/_candidate": Book.from_staged(
            {f: book[f] for f in FEEDS} | updated_tables
        ),
    }

    def build_marts(root: str) -> None:
        with Warehouse(spark, root).transaction() as txn:
            DerivedMarts(builds[root]).store(txn, BOOK_MARTS)

    run_concurrently(spark, build_marts, builds)
    if releases.compare_builds(spark, *builds, report_warehouse):
        logger.info("the candidate differs from the published marts")
    return report_warehouse.read(releases.DIFF_TABLE)


def row_level_access(
    spark: SparkSession, source: str, grants: access.Grants = GRANTS
) -> DataFrame:
    """Register row-level security views of the marts and report how much data each role sees."""
    access.publish_role_views(open_marts(spark, source), grants)
    return access.build_access_report(spark, list(grants))


def retention_purge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = RETENTION_CUTOFF,
) -> DataFrame:
    """Purge customers whose business ended before the cutoff, along with all their records."""
    return retention.purge_dormant_customers(
        _prepare_warehouse(spark, source, target), cutoff
    )


def _prepare_warehouse(
    spark: SparkSession, source: str, target: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as txn:
        if not any(name in txn for name in RAW_TABLES):
            store_book(txn, {f: read_table(spark, source, f.raw_table) for f in FEEDS})
    return warehouse
