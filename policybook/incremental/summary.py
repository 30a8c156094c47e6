"""Incremental refresh of the policy summary, recomputing only the affected policies."""

from pyspark.sql import DataFrame

from policybook.incremental.changelog import TrackedTable
from policybook.operators.frames import union_all
from policybook.operators.joins import skew_safe_join, prune_by_batch_keys
from policybook.plans.marts import DerivedMarts
from policybook.plans.staging import Book
from policybook.sources.schemas import CLAIMS, CUSTOMERS, POLICIES, TRANSACTIONS
from policybook.sources.scratch import materialize
from policybook.sources.warehouse import Warehouse

SUMMARY_TABLE = "fct_policy_summary"

# The state of the policies and claims as of the last summary refresh.
_POLICIES = TrackedTable("summary_policies", POLICIES)
_CLAIMS = TrackedTable(
    "summary_claims",
    CLAIMS,
    ("policy_id", "claim_status", "claim_amount", "settlement_amount"),
)


def initialize_summary(warehouse: Warehouse, book: Book) -> None:
    """Write the summary of ``book`` and its tracked input tables, unless already initialized."""
    with warehouse.transaction() as changes:
        if _POLICIES.name not in changes:
            tables = {
                t.name: t.starting_rows(book[t.feed]) for t in (_POLICIES, _CLAIMS)
            }
            changes.replace(
                tables | {SUMMARY_TABLE: DerivedMarts(book).table(SUMMARY_TABLE)}
            )


def refresh_summary(
    warehouse: Warehouse,
    book: Book,
    policy_updates: DataFrame,
    claim_updates: DataFrame,
) -> None:
    """Apply pending changes and rebuild the affected summary rows in a single transaction.

    The result equals a full rebuild. A reassigned claim affects both its old and its new policy.
    ``book`` supplies the customers and transactions, which have no change log.
    """
    with warehouse.transaction() as changes:
        deltas = []
        for table, changelog in ((_POLICIES, policy_updates), (_CLAIMS, claim_updates)):
            if backlog := table.backlog(changes, changelog):
                deltas.append(table.apply(changes, backlog.updates))
                changes.progress.update(backlog.progress)
        if not deltas:
            return
        id_dfs = (
            df.select("policy_id")
            for delta in deltas
            for df in (delta.removed, delta.added)
        )
        affected_ids = materialize(union_all(id_dfs).dropna().distinct())

        def filter_to_affected(df: DataFrame) -> DataFrame:
            return skew_safe_join(df, affected_ids, "policy_id", "left_semi")

        policies = materialize(filter_to_affected(_POLICIES.read(changes)))
        affected_book = Book.from_staged(
            {
                CUSTOMERS: prune_by_batch_keys(policies, book.customers, "customer_id"),
                POLICIES: policies,
                CLAIMS: filter_to_affected(_CLAIMS.read(changes)),
                TRANSACTIONS: filter_to_affected(book.transactions),
            }
        )
        rebuilt = DerivedMarts(affected_book).table(SUMMARY_TABLE)
        changes.supersede(SUMMARY_TABLE, affected_ids, rebuilt)
