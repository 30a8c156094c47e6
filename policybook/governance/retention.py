"""Purge customers whose business ended before a retention cutoff.

A customer is dormant if all their policies have ended, all their claims are closed, and none of
their records has a date or load timestamp on or after the cutoff. A null status or load timestamp
prevents a customer from being purged, because deletion is irreversible.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, to_date

from policybook.functions import labels
from policybook.functions.logic import any_of
from policybook.functions.money import MONEY_TYPE, sum_or_zero
from policybook.operators.frames import union_all
from policybook.operators.joins import skew_safe_join
from policybook.plans.build import store_book
from policybook.quality.runner import CHECKED_TABLES
from policybook.sources.schemas import (
    CLAIMS,
    CUSTOMERS,
    FEEDS,
    POLICIES,
    TRANSACTIONS,
    Feed,
)
from policybook.sources.scratch import materialize
from policybook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PURGE_REPORT_TABLE = "retention_purge"

# Status column and its terminal values, for each feed that has a status.
_TERMINAL_STATUSES = {
    POLICIES: ("policy_status", (labels.LAPSED, "Cancelled", "Expired")),
    CLAIMS: ("claim_status", (labels.SETTLED, labels.DENIED)),
}


def purge_dormant_customers(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Republish the raw tables and marts without dormant customers, and expire older versions.

    Returns the purged and retained row counts per raw table. Files from earlier runs become
    unreadable through the warehouse but are only logged for their owner to delete, as are any
    tables owned by other jobs. An interrupted run is safe to retry.
    """
    with warehouse.transaction() as txn:
        raw_tables = {feed: txn.read(feed.raw_table) for feed in FEEDS}
        if not all("loaded_at" in df.columns for df in raw_tables.values()):
            raise ValueError(
                f"the raw tables in {warehouse.root} have no load times to judge by"
            )
        store_book(txn, filter_retained_records(raw_tables, cutoff))
        summary_dfs = [
            _summarize_purge(feed, raw_tables[feed], txn.read(feed.raw_table))
            for feed in FEEDS
        ]
        txn.replace({PURGE_REPORT_TABLE: union_all(summary_dfs)})

    if stale_folders := warehouse.forget_history():
        logger.warning(
            "remove these folders to complete the purge: %s", ", ".join(stale_folders)
        )
    if unpurged_tables := sorted(
        set(txn.table_names()) - {*CHECKED_TABLES, PURGE_REPORT_TABLE}
    ):
        logger.warning(
            "these tables belong to other jobs and were not purged: %s", unpurged_tables
        )
    return txn.read(PURGE_REPORT_TABLE)


def filter_retained_records(
    raw_tables: Mapping[Feed, DataFrame], cutoff: date
) -> dict[Feed, DataFrame]:
    """Return the raw tables with dormant customers' records removed.

    To avoid orphans, claims and transactions are kept if any retained policy has their policy id.
    """
    live_tables = {
        feed: df.filter(_is_live(feed, cutoff)) for feed, df in raw_tables.items()
    }
    activity_ids_df = union_all(
        live_tables[feed].select("policy_id") for feed in (CLAIMS, TRANSACTIONS)
    )
    policies_with_activity_df = skew_safe_join(
        raw_tables[POLICIES], activity_ids_df, "policy_id", "left_semi"
    )
    activity_dfs = (
        live_tables[CUSTOMERS],
        live_tables[POLICIES],
        policies_with_activity_df,
    )
    active_ids_df = union_all(df.select("customer_id") for df in activity_dfs)
    dormant_ids_df = _anti_join_ids(raw_tables[CUSTOMERS], active_ids_df, "customer_id")

    retained = {
        f: skew_safe_join(raw_tables[f], dormant_ids_df, "customer_id", "left_anti")
        for f in (CUSTOMERS, POLICIES)
    }
    purged_policies_df = skew_safe_join(
        raw_tables[POLICIES], dormant_ids_df, "customer_id", "left_semi"
    )
    purged_ids_df = _anti_join_ids(purged_policies_df, retained[POLICIES], "policy_id")
    for feed in (CLAIMS, TRANSACTIONS):
        retained[feed] = skew_safe_join(
            raw_tables[feed], purged_ids_df, "policy_id", "left_anti"
        )
    return {feed: df.select(*raw_tables[feed].columns) for feed, df in retained.items()}


def _is_live(feed: Feed, cutoff: date) -> Column:
    date_cols = [
        "loaded_at",
        *(name for name, dtype in feed.columns.items() if dtype == "date"),
    ]
    conditions = [isnull("loaded_at"), *(to_date(name) >= cutoff for name in date_cols)]
    if feed in _TERMINAL_STATUSES:
        status_col, terminal_statuses = _TERMINAL_STATUSES[feed]
        conditions += [isnull(status_col), ~col(status_col).isin(*terminal_statuses)]
    return any_of(conditions)


def _anti_join_ids(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    left_ids_df, right_ids_df = (
        df.select(key).dropna().distinct() for df in (left_df, right_df)
    )
    return materialize(left_ids_df.join(right_ids_df, key, "left_anti"))


def _summarize_purge(
    feed: Feed, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    amount = col(feed.amount) if feed.amount else lit(None).cast(MONEY_TYPE)
    return after_df.select(
        lit(feed.raw_table).alias("table_name"),
        (before_df.count() - count("*")).alias("purged_rows"),
        count("*").alias("kept_rows"),
        sum_or_zero(amount).alias("kept_amount"),
    )
