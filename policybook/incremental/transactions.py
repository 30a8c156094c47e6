"""Incremental merges into a fact table with one row per transaction.

The source resends a transaction to report its final status or to correct its date, and it may do
so months later. Rows are therefore matched by id across the whole table, with no lookback window.
"""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from policybook.functions.logic import all_not_null
from policybook.functions.sketches import checksum
from policybook.operators.frames import first_per_key, union_all
from policybook.operators.joins import skew_safe_join
from policybook.operators.skew import materialize_unless_small
from policybook.plans.marts import MART_COLUMNS, with_derived_column
from policybook.sources.warehouse import Snapshot, Transaction, Warehouse

logger = logging.getLogger(__name__)

CURRENT_TRANSACTIONS_TABLE = "current_transactions"
UNKEYED_TRANSACTIONS_TABLE = "unkeyed_transactions"

# Ties on loaded_at are broken by these columns, in ascending order.
_TIE_BREAKERS = (
    "transaction_status",
    "transaction_date",
    "transaction_amount",
    "policy_id",
    "transaction_type",
)


def merge_loads(
    warehouse: Warehouse, raw: DataFrame, policies: DataFrame, cutoffs: Sequence[date]
) -> None:
    """Split ``raw`` into loads at the cutoff dates and merge those that are new or changed.

    Each load's checksum is committed in the same warehouse version as its rows. The load is merged
    again if its checksum changes.
    """
    load_filters = _build_load_filters(cutoffs)
    checksums = raw.agg(
        *[checksum(raw.columns, in_load) for in_load in load_filters.values()]
    ).first()
    holders = policies.groupBy("policy_id").agg(
        F.min("customer_id").alias("customer_id")
    )
    for (name, in_load), load_checksum in zip(load_filters.items(), checksums):
        with warehouse.transaction() as changes:
            if changes.progress.get(name) != load_checksum:
                logger.info("merging %s", name)
                merge_load(changes, raw.filter(in_load), holders)
                changes.progress[name] = load_checksum


def merge_load(changes: Transaction, load: DataFrame, holders: DataFrame) -> None:
    """Upsert the last loaded version of each transaction; store rows with a null id separately."""
    keyed = load.filter(all_not_null("transaction_id"))
    order_by = [desc_nulls_last("loaded_at"), *map(asc_nulls_last, _TIE_BREAKERS)]

    def build_latest_facts(versions: DataFrame) -> DataFrame:
        latest = first_per_key(
            versions.select(*keyed.columns), ["transaction_id"], order_by
        )
        facts = skew_safe_join(latest, holders, "policy_id", like=keyed)
        return with_derived_column(facts, "fct_transactions")

    if CURRENT_TRANSACTIONS_TABLE in changes:
        changes.merge(
            CURRENT_TRANSACTIONS_TABLE,
            keyed.select("transaction_id"),
            lambda existing: build_latest_facts(union_all([existing, keyed])),
        )
    else:
        changes.replace({CURRENT_TRANSACTIONS_TABLE: build_latest_facts(keyed)})

    # A load contains every row for its loaded_at values, so upserting on loaded_at is idempotent.
    unkeyed = materialize_unless_small(load.filter(~all_not_null("transaction_id")))
    changes.upsert(UNKEYED_TRANSACTIONS_TABLE, unkeyed, ["loaded_at"])


def current_transactions(snapshot: Snapshot) -> DataFrame:
    """Read the merged table, selecting the ``fct_transactions`` columns."""
    return snapshot.read(CURRENT_TRANSACTIONS_TABLE).select(
        *MART_COLUMNS["fct_transactions"]
    )


def _build_load_filters(cutoffs: Sequence[date]) -> dict[str, Column]:
    """Map each load name to its filter. Rows with a null ``loaded_at`` belong to the first load."""
    loaded_at = col("loaded_at")

    def loaded_before(cutoff: date) -> Column:
        return loaded_at.isNull() | (loaded_at < lit(cutoff).cast("timestamp_ntz"))

    filters = {}
    for start, end in pairwise([None, *sorted(set(cutoffs)), None]):
        name = (
            f"transactions loaded from {start or 'the beginning'} until {end or 'now'}"
        )
        start_filter = ~loaded_before(start) if start else lit(True)
        filters[name] = start_filter & loaded_before(end) if end else start_filter
    return filters
