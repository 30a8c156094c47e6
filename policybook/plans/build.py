"""Warehouse build pipeline: load the CSV files, build the marts and run data quality checks.

Each step commits all of its tables atomically as one version. An interrupted run keeps its
completed steps and discards the one in progress, so it can be rerun or resumed from that step.
Marts and check results record their lineage and are treated as missing once their inputs change.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from policybook.functions.money import MONEY_TYPE, or_zero, total
from policybook.operators.frames import union_all
from policybook.plans.extract import load_feeds, quarantine_unreadable
from policybook.plans.marts import MART_COLUMNS, DerivedMarts
from policybook.plans.staging import (
    Book,
    materialize_typed_records,
    readable_records,
    stage,
)
from policybook.quality.runner import (
    CHECK_RESULTS,
    CHECKED_TABLES,
    require_passing,
    run_checks,
)
from policybook.quality.suite import declared_checks, layer_of
from policybook.sources.schemas import FEEDS, RAW_TABLES, Feed
from policybook.sources.warehouse import Snapshot, Transaction, Warehouse

logger = logging.getLogger(__name__)

BUILD_STEPS = ("load", "models", "checks")

# The amount column used to reconcile each fact table with the source systems.
CONTROL_COLUMNS = {
    "fct_policies": "annual_premium_amount",
    "fct_claims": "claim_amount",
    "fct_transactions": "transaction_amount",
    "fct_policy_summary": "total_settlement_paid",
}


def build_from_csv(
    warehouse: Warehouse,
    input_dir: str,
    steps: Sequence[str] = BUILD_STEPS,
    strict: bool = False,
) -> DataFrame:
    """Run the given steps, in the order load, models, checks.

    Returns the row count and check results of each up-to-date table and view. Invalid data fails
    the run only if ``strict``: an unparseable value then fails the load, and failed checks raise
    an error after their results are stored.
    """
    if not steps or not set(steps) <= set(BUILD_STEPS):
        raise ValueError(
            f"cannot run the steps {list(steps)}; choose from {BUILD_STEPS}"
        )
    typed_dfs = None
    if "load" in steps:
        logger.info("loading %s into %s", input_dir, warehouse.root)
        with warehouse.transaction() as txn:
            load_feeds(txn, input_dir)
            typed_dfs = materialize_typed_records(
                warehouse.spark, lambda feed: txn.read(feed.raw_table)
            )
            quarantine_unreadable(txn, typed_dfs, strict)

    raw_snapshot = warehouse.snapshot()
    raw = {name: raw_snapshot.read(name) for name in RAW_TABLES}
    Book.from_staged(
        {feed: stage(raw[feed.raw_table], feed) for feed in FEEDS}
    ).publish_views()
    typed_dfs = typed_dfs or materialize_typed_records(
        warehouse.spark, lambda feed: raw[feed.raw_table]
    )
    book = Book.from_staged(
        {feed: readable_records(typed_dfs[feed], feed) for feed in FEEDS}
    )
    tables = raw | {feed.staging_view: book[feed] for feed in FEEDS}

    if "models" in steps:
        logger.info("building the marts in %s", warehouse.root)
        with warehouse.transaction() as txn:
            DerivedMarts(book).store(txn)
    mart_snapshot = warehouse.snapshot()
    tables |= {
        name: mart_snapshot.read(name)
        for name in MART_COLUMNS
        if mart_snapshot.is_current(name)
    }

    if "checks" in steps:
        logger.info("checking %s", warehouse.root)
        checks = [
            check for check in declared_checks() if tables.keys() >= set(check.tables)
        ]
        with warehouse.transaction() as txn:
            results = {CHECK_RESULTS: run_checks(checks, tables.__getitem__)}
            txn.replace(results, built_from=CHECKED_TABLES)
        if strict:
            require_passing(txn.read(CHECK_RESULTS))
    return _summarize_build(tables, warehouse.snapshot())


def build_marts(warehouse: Warehouse, book: Book) -> None:
    """Publish the staging views and atomically replace the six marts."""
    book.publish_views()
    with warehouse.transaction() as txn:
        DerivedMarts(book).store(txn)


def store_book(txn: Transaction, raw: Mapping[Feed, DataFrame]) -> None:
    """Overwrite the four raw tables with ``raw`` and rebuild the six marts from them."""
    txn.replace({feed.raw_table: df for feed, df in raw.items()})
    book = Book.from_staged(
        {feed: stage(txn.read(feed.raw_table), feed) for feed in raw}
    )
    DerivedMarts(book).store(txn)


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count and control total of each stored mart."""
    null_amount = lit(None).cast(MONEY_TYPE)
    return union_all(
        snapshot.read(name).select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total(CONTROL_COLUMNS.get(name, null_amount)).alias("control_total"),
        )
        for name in MART_COLUMNS
    )


def _summarize_build(tables: Mapping[str, DataFrame], snapshot: Snapshot) -> DataFrame:
    row_counts = [
        df.selectExpr(
            f"'{layer_of(name)}' AS layer",
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "boolean(NULL) AS passed",
        )
        for name, df in tables.items()
    ]
    check_results = (
        [snapshot.read(CHECK_RESULTS)] if snapshot.is_current(CHECK_RESULTS) else []
    )
    return (
        union_all([*row_counts, *check_results])
        .groupBy("layer", "table_name")
        .agg(
            or_zero(F.sum("row_count")).alias("row_count"),
            count("passed").alias("check_count"),
            count_if(~col("passed")).alias("failed_checks"),
        )
    )
