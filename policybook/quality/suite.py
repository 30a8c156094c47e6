"""The checks declared on the warehouse: 19 on raw tables, 24 on staging views and 51 on marts."""

from collections.abc import Mapping, Sequence
from typing import TypeVar

from policybook.functions import labels
from policybook.plans.marts import MART_FEEDS
from policybook.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from policybook.sources.schemas import Feed

LAYERS = ("raw", "staging", "marts")

SomeCheck = TypeVar("SomeCheck", bound=Check)


def _build_table_checks(
    table: str,
    keys: Sequence[str],
    parents: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
    not_negative: Sequence[str] = (),
) -> list[Check]:
    """Build a table's not-null, uniqueness, referential integrity and non-negative checks.

    Unique keys and foreign keys get not-null checks along with the ``required`` columns.
    """
    parents = parents or {}
    return [
        *[NotNull(table, column) for column in (*keys, *parents, *required)],
        *[Unique(table, column) for column in keys],
        *[Relationship(table, column, parent) for column, parent in parents.items()],
        *[Rule(table, column, f"{column} >= 0") for column in not_negative],
    ]


_CHECKS = (
    *_build_table_checks(
        "raw_customers", keys=["customer_id"], required=["customer_name"]
    ),
    *_build_table_checks(
        "raw_policies",
        keys=["policy_id", "policy_number"],
        parents={"customer_id": "raw_customers"},
    ),
    *_build_table_checks(
        "raw_claims",
        keys=["claim_id", "claim_number"],
        parents={"policy_id": "raw_policies"},
    ),
    *_build_table_checks(
        "raw_transactions",
        keys=["transaction_id"],
        parents={"policy_id": "raw_policies"},
    ),
    *_build_table_checks(
        "stg_customers", keys=["customer_id"], required=["customer_name"]
    ),
    *_build_table_checks(
        "stg_policies",
        keys=["policy_id", "policy_number"],
        parents={"customer_id": "stg_customers"},
        required=["policy_type", "policy_status"],
    ),
    *_build_table_checks(
        "stg_claims",
        keys=["claim_id", "claim_number"],
        parents={"policy_id": "stg_policies"},
        required=["claim_status"],
    ),
    *_build_table_checks(
        "stg_transactions",
        keys=["transaction_id"],
        parents={"policy_id": "stg_policies"},
        required=["transaction_type", "transaction_status"],
    ),
    *_build_table_checks("dim_customers", keys=["customer_id"], required=["age_band"]),
    AcceptedValues("dim_customers", "age_band", labels.AGE_BANDS),
    *_build_table_checks("dim_dates", keys=["date_day"]),
    *_build_table_checks(
        "fct_policies",
        keys=["policy_id", "policy_number"],
        parents={"customer_id": "dim_customers"},
        required=["policy_type", "policy_status", "is_active_policy"],
        not_negative=["coverage_amount", "annual_premium_amount"],
    ),
    *_build_table_checks(
        "fct_claims",
        keys=["claim_id", "claim_number"],
        parents={"policy_id": "fct_policies", "customer_id": "dim_customers"},
        required=["claim_status", "claim_date", "is_settled_claim"],
        not_negative=["claim_amount", "settlement_amount"],
    ),
    Rule(
        "fct_claims",
        "settlement_date",
        holds="settlement_date >= claim_date",
        scope="settlement_date IS NOT NULL",
    ),
    *_build_table_checks(
        "fct_transactions",
        keys=["transaction_id"],
        parents={"policy_id": "fct_policies", "customer_id": "dim_customers"},
        required=[
            "transaction_type",
            "transaction_status",
            "transaction_date",
            "is_completed_transaction",
        ],
    ),
    Rule(
        "fct_transactions",
        "transaction_amount",
        holds="transaction_amount >= 0",
        scope=f"transaction_type = '{labels.PREMIUM_PAYMENT}'",
    ),
    *_build_table_checks(
        "fct_policy_summary",
        keys=["policy_id", "policy_number"],
        parents={"customer_id": "dim_customers"},
        required=["policy_type", "policy_status", "is_active_policy"],
    ),
)

# Values outside these lists should be reviewed but are not errors, so they never fail a layer.
ADVISORY_CHECKS = (
    AcceptedValues("raw_policies", "policy_type", labels.POLICY_TYPES),
    AcceptedValues("raw_policies", "policy_status", labels.POLICY_STATUSES),
    AcceptedValues("raw_claims", "claim_status", labels.CLAIM_STATUSES),
    AcceptedValues(
        "raw_transactions", "transaction_status", labels.TRANSACTION_STATUSES
    ),
)


def layer_of(table: str) -> str:
    """Return a table's layer based on its name prefix."""
    return {"raw": "raw", "stg": "staging"}.get(table.partition("_")[0], "marts")


def declared_checks(
    layer: str | None = None, kind: type[SomeCheck] = Check
) -> list[SomeCheck]:
    """Return the declared checks, optionally filtered by layer and check type."""
    if layer not in (None, *LAYERS):
        raise ValueError(f"unknown layer {layer!r}; choose from {LAYERS}")
    return [
        c for c in _CHECKS if isinstance(c, kind) and layer in (None, layer_of(c.table))
    ]


def checks_on_feed(feed: Feed, kind: type[SomeCheck]) -> list[SomeCheck]:
    """Return the checks of type ``kind`` on a feed's own columns, deduplicated across layers."""
    marts = [mart for mart, mart_feed in MART_FEEDS.items() if mart_feed is feed]
    tables = {feed.raw_table, feed.staging_view, *marts}
    columns = {feed.staged_name(column) for column in feed.columns}
    feed_checks = (
        c
        for c in declared_checks(kind=kind)
        if c.table in tables and c.column in columns
    )
    return list({_check_signature(check): check for check in feed_checks}.values())


def _check_signature(check: Check) -> tuple:
    """Return a deduplication key for a check, ignoring its layer-specific table names."""
    field_values = [
        value
        for field, value in vars(check).items()
        if field not in ("table", "parent")
    ]
    return check.name, *field_values
