"""Validate raw rows and publish marts that pass every data quality check.

Each raw row gets the first verdict that applies:

* ``missing_value``: a column required by any layer is null.
* ``repeated_key``: its id or business key is duplicated. All duplicates are rejected.
* ``broken_rule``: it fails any other row-level check.
* ``no_parent``: its customer or policy is not certified.
* ``certified``: none of the above.

The conditions are derived from the declared checks, so new checks also apply to certification.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from policybook.functions.logic import any_of, first_matching_condition_name
from policybook.functions.money import MONEY_TYPE, sum_or_zero
from policybook.operators.frames import union_all
from policybook.operators.joins import skew_safe_join
from policybook.operators.sizing import small_tasks
from policybook.operators.skew import materialize_unless_small
from policybook.plans.marts import DerivedMarts
from policybook.plans.staging import Book
from policybook.quality.checks import NotNull, Relationship, RowCheck, Unique
from policybook.quality.runner import (
    CHECK_RESULTS,
    CHECKED_TABLES,
    require_passing,
    run_checks,
)
from policybook.quality.suite import checks_on_feed, declared_checks
from policybook.sources.schemas import FEEDS, Feed
from policybook.sources.scratch import materialize
from policybook.sources.warehouse import Warehouse

CERTIFIED = "certified"
VERDICT_TOTALS = "certification_totals"


def publish_certified(warehouse: Warehouse, raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Write marts from the certified rows, quarantine the rest, and return totals by verdict.

    Follows write-audit-publish: the written marts are published only if all checks pass. Otherwise
    ``ChecksFailedError`` is raised and readers keep seeing the previous version.
    """
    verdict_dfs: dict[Feed, DataFrame] = {}
    for feed in FEEDS:
        with small_tasks(warehouse.spark, raw[feed], *verdict_dfs.values()):
            verdict_dfs[feed] = materialize(
                assign_verdicts(raw[feed], feed, verdict_dfs)
            )
    is_certified = col("verdict") == CERTIFIED
    book = Book.from_staged(
        {feed: df.filter(is_certified) for feed, df in verdict_dfs.items()}
    )
    quarantine = {
        f"quarantined_{f.name}": df.filter(~is_certified)
        for f, df in verdict_dfs.items()
    }

    with small_tasks(
        warehouse.spark, *verdict_dfs.values()
    ), warehouse.transaction() as txn:
        DerivedMarts(book).store(txn)
        check_results = run_checks(declared_checks("marts"), txn.read)
        reports = {
            VERDICT_TOTALS: verdict_totals(verdict_dfs),
            CHECK_RESULTS: check_results,
        }
        txn.replace(quarantine | reports, built_from=CHECKED_TABLES)
        require_passing(txn.read(CHECK_RESULTS))
    return txn.read(VERDICT_TOTALS)


def assign_verdicts(
    raw: DataFrame, feed: Feed, parent_verdict_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Rename the raw columns to their staging names and add a ``verdict`` column."""
    df = source_df = raw.withColumnsRenamed(dict(feed.renames))

    duplicate_flags = []
    for check in checks_on_feed(feed, Unique):
        flag = f"_repeated_{check.column}"
        duplicate_keys = check.repeated_values(source_df).select(
            check.column, lit(True).alias(flag)
        )
        df = skew_safe_join(
            df, materialize_unless_small(duplicate_keys), check.column, like=source_df
        )
        duplicate_flags.append(col(flag))

    orphan_flags = []
    for check in checks_on_feed(feed, Relationship):
        parent_df = next(
            table for f, table in parent_verdict_dfs.items() if f.id == check.column
        )
        flag = f"_certified_{check.column}"
        certified_df = parent_df.filter(col("verdict") == CERTIFIED)
        certified_ids = certified_df.select(check.column, lit(True).alias(flag))
        df = skew_safe_join(df, certified_ids, check.column, like=source_df)
        orphan_flags.append(col(flag).isNull())

    verdict = first_matching_condition_name(
        {
            "missing_value": any_of(
                check.broken() for check in checks_on_feed(feed, NotNull)
            ),
            "repeated_key": any_of(duplicate_flags),
            "broken_rule": any_of(
                check.broken() for check in checks_on_feed(feed, RowCheck)
            ),
            "no_parent": any_of(orphan_flags),
            CERTIFIED: lit(True),
        }
    )
    return df.select(*source_df.columns, verdict.alias("verdict"))


def verdict_totals(verdict_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the row count and total dollar amount by raw table and verdict."""
    amounts_df = union_all(
        df.select(
            lit(feed.raw_table).alias("table_name"),
            "verdict",
            lit(df[feed.staged_name(feed.amount)] if feed.amount else None)
            .cast(MONEY_TYPE)
            .alias("amount"),
        )
        for feed, df in verdict_dfs.items()
    )
    return amounts_df.groupBy("table_name", "verdict").agg(
        count("*").alias("row_count"), sum_or_zero("amount").alias("total_amount")
    )
