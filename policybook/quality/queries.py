"""Entry points for checking, monitoring and auditing the raw tables in a ``source`` folder."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from policybook.functions.dates import REPORT_START_DATE, VALUATION_DATE
from policybook.operators.frames import union_all
from policybook.plans.marts import DerivedMarts, Marts, open_marts
from policybook.plans.staging import Book, read_raw, stage, text_columns
from policybook.quality import audits, listings, monitoring, profiling, runner
from policybook.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from policybook.quality.suite import ADVISORY_CHECKS, checks_on_feed, declared_checks
from policybook.sources.schemas import CLAIMS, FEEDS, POLICIES, TRANSACTIONS, Feed
from policybook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FRESHNESS_CHECK_TIME = datetime(2026, 1, 2, 12)


def quality_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layer: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the declared checks, optionally for a single layer, and store the results.

    Failures are logged as a warning; if ``strict``, they raise ``ChecksFailedError`` instead.
    """
    with Warehouse(spark, target).transaction() as txn:
        txn.replace(
            {runner.CHECK_RESULTS: _run_layer_checks(spark, source, layer)},
            runner.CHECKED_TABLES,
        )
    results = txn.read(runner.CHECK_RESULTS)
    if strict:
        runner.require_passing(results)
    elif failed := runner.failed_checks(results):
        logger.warning(
            "%d of %d checks failed", len(failed), len(declared_checks(layer))
        )
    return results


def quality_raw_layer(spark: SparkSession, source: str) -> DataFrame:
    """Run the checks on the raw tables."""
    return _run_layer_checks(spark, source, "raw")


def quality_staging_layer(spark: SparkSession, source: str) -> DataFrame:
    """Run the checks on the staging views."""
    return _run_layer_checks(spark, source, "staging")


def quality_mart_layer(spark: SparkSession, source: str) -> DataFrame:
    """Run the checks on the marts."""
    return _run_layer_checks(spark, source, "marts")


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """List the nulls in raw columns that have a not-null check in any layer."""
    checks = [
        replace(check, table=feed.raw_table)
        for feed in FEEDS
        for check in checks_on_feed(feed, NotNull)
    ]
    return listings.missing_values(checks, _make_table_reader(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """List the duplicate IDs and business keys in each raw table."""
    return listings.list_duplicate_keys(
        declared_checks("raw", Unique), _make_table_reader(spark, source)
    )


def check_relationship(spark: SparkSession, source: str) -> DataFrame:
    """List the policies, claims and transactions whose foreign key has no parent row."""
    return listings.list_orphan_rows(
        declared_checks("raw", Relationship), _make_table_reader(spark, source)
    )


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """List the rows whose type, status or band is not an accepted value."""
    checks = [*declared_checks(kind=AcceptedValues), *ADVISORY_CHECKS]
    return listings.list_invalid_values(
        checks, _make_table_reader(spark, source), "found_value"
    )


def check_rule(spark: SparkSession, source: str) -> DataFrame:
    """List the negative coverage, premium, claim and settlement amounts in the marts."""
    checks = [rule for rule in declared_checks(kind=Rule) if not rule.scope]
    return listings.list_invalid_values(
        checks, _make_table_reader(spark, source), "amount"
    )


def check_scoped_rule(spark: SparkSession, source: str) -> DataFrame:
    """List the claims closed before they were filed and the negative premium payments."""
    checks = [rule for rule in declared_checks(kind=Rule) if rule.scope]
    detail_columns = [
        "policy_id",
        "claim_date",
        "settlement_date",
        "transaction_amount",
    ]
    return listings.list_invalid_rows(
        checks, _make_table_reader(spark, source), detail_columns
    )


def source_freshness(
    spark: SparkSession, source: str, checked_at: datetime = FRESHNESS_CHECK_TIME
) -> DataFrame:
    """Report the freshness and ingestion lag of each raw table."""
    return monitoring.freshness(_read_raw_tables(spark, source, *FEEDS), checked_at)


def load_volume_alerts(
    spark: SparkSession,
    source: str,
    first: date = REPORT_START_DATE,
    last: date = VALUATION_DATE,
) -> DataFrame:
    """Flag the days with unusually low or high claim or transaction load volumes."""
    return monitoring.volume_alerts(
        _read_raw_tables(spark, source, CLAIMS, TRANSACTIONS), first, last
    )


def summary_reconciliation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile the amounts in the raw tables with the policy summary.

    The summary is read from ``target``, or computed from the source if no target is given.
    """
    book = Book.from_source(spark, source)
    marts = open_marts(spark, target) if target else DerivedMarts(book)
    return audits.reconcile_summary(book, marts)


def claim_consistency_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the claims that are internally inconsistent or conflict with their policy."""
    return audits.inconsistent_claims(Book.from_source(spark, source))


def claim_audit_sample(spark: SparkSession, source: str) -> DataFrame:
    """Draw a deterministic 2% sample of settled claims, stratified by category and filing year."""
    return audits.audit_sample(Book.from_source(spark, source).claims)


def label_variants(spark: SparkSession, source: str) -> DataFrame:
    """List the misspelled labels that exclude rows from metrics, with their standard spelling."""
    return audits.label_variants(
        {f.raw_table: read_raw(spark, source, f) for f in FEEDS}
    )


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the missing-value count and approximate distinct count of every raw column."""
    return profiling.profile_columns(
        {f.raw_table: read_raw(spark, source, f) for f in FEEDS}
    )


def heavy_hitter_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find the policy and customer IDs that account for at least 0.1% of a table's rows."""
    foreign_keys = {
        TRANSACTIONS: "policy_id",
        CLAIMS: "policy_id",
        POLICIES: "customer_id",
    }
    return union_all(
        profiling.find_heavy_hitters(df, foreign_keys[feed]).select(
            lit(feed.raw_table).alias("table_name"), "*"
        )
        for feed, df in _read_raw_tables(spark, source, *foreign_keys).items()
    )


def _make_table_reader(
    spark: SparkSession, source: str, marts: Marts | None = None
) -> Callable[..., DataFrame]:
    """Return a function that reads a raw table, view or mart by name, with an optional filter."""
    marts = marts or open_marts(spark, source)
    feeds_by_table = {
        name: feed for feed in FEEDS for name in (feed.raw_table, feed.staging_view)
    }

    def read_table(name: str, where: Column | None = None) -> DataFrame:
        if name not in feeds_by_table:
            return marts.table(name, where)
        df = read_raw(spark, source, feeds_by_table[name])
        if name == feeds_by_table[name].staging_view:
            df = stage(df, feeds_by_table[name])
        return df if where is None else df.filter(where)

    return read_table


def _run_layer_checks(spark: SparkSession, source: str, layer: str | None) -> DataFrame:
    marts = open_marts(spark, source)
    read_table = _make_table_reader(spark, source, marts)
    # A view over a typed raw table keeps all its rows and values, so one scan covers both layers.
    equivalent_tables = {
        feed.raw_table: feed.staging_view
        for feed in FEEDS
        if layer is None and not text_columns(read_table(feed.raw_table), feed)
    }
    checks = declared_checks(layer)

    def read_for_checks(name: str) -> DataFrame:
        if name != "fct_policy_summary":
            return read_table(name)
        # Skip the summary totals: no check reads them, and they would rescan both child tables.
        return marts.policy_summary(
            *dict.fromkeys(c.column for c in checks if c.table == name)
        )

    return runner.run_checks(checks, read_for_checks, equivalent_tables)


def _read_raw_tables(
    spark: SparkSession, source: str, *feeds: Feed
) -> dict[Feed, DataFrame]:
    return {feed: read_raw(spark, source, feed) for feed in feeds}
