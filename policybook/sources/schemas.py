"""Explicit schemas for all warehouse inputs. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from policybook.functions.money import MONEY_TYPE


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema and staging metadata for one of the four source feeds.

    ``columns`` maps each source column to its type, in file order, starting with the ID column.
    ``staged_columns`` defines the column order in the staging view, where ``renames`` are applied.
    """

    name: str
    columns: Mapping[str, str]
    staged_columns: tuple[str, ...]
    renames: Mapping[str, str] = field(default_factory=dict)
    business_date: str | None = None
    amount: str | None = None

    @property
    def id(self) -> str:
        return next(iter(self.columns))

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_view(self) -> str:
        return f"stg_{self.name}"

    def staged_name(self, column: str) -> str:
        """Return a source column's name in the staging and downstream layers."""
        return self.renames.get(column, column)


CUSTOMERS = Feed(
    name="customers",
    columns={
        "customer_id": "bigint",
        "customer_name": "string",
        "state": "string",
        "age": "int",
        "customer_segment": "string",
    },
    staged_columns=("customer_id", "customer_name", "state", "age", "customer_segment"),
    renames={"state": "state_code"},
)

POLICIES = Feed(
    name="policies",
    columns={
        "policy_id": "bigint",
        "customer_id": "bigint",
        "policy_number": "string",
        "policy_type": "string",
        "coverage_amount": MONEY_TYPE,
        "annual_premium": MONEY_TYPE,
        "policy_start_date": "date",
        "policy_status": "string",
    },
    staged_columns=(
        "policy_id",
        "customer_id",
        "policy_number",
        "policy_type",
        "policy_status",
        "coverage_amount",
        "annual_premium",
        "policy_start_date",
    ),
    renames={"annual_premium": "annual_premium_amount"},
    business_date="policy_start_date",
    amount="annual_premium",
)

CLAIMS = Feed(
    name="claims",
    columns={
        "claim_id": "bigint",
        "policy_id": "bigint",
        "claim_number": "string",
        "claim_date": "date",
        "claim_category": "string",
        "claim_amount": MONEY_TYPE,
        "claim_status": "string",
        "settlement_date": "date",
        "settlement_amount": MONEY_TYPE,
        "days_to_settlement": "int",
    },
    staged_columns=(
        "claim_id",
        "policy_id",
        "claim_number",
        "claim_category",
        "claim_status",
        "claim_amount",
        "settlement_amount",
        "claim_date",
        "settlement_date",
        "days_to_settlement",
    ),
    business_date="claim_date",
    amount="claim_amount",
)

TRANSACTIONS = Feed(
    name="transactions",
    columns={
        "transaction_id": "bigint",
        "policy_id": "bigint",
        "transaction_date": "date",
        "transaction_type": "string",
        "transaction_amount": MONEY_TYPE,
        "transaction_status": "string",
    },
    staged_columns=(
        "transaction_id",
        "policy_id",
        "transaction_type",
        "transaction_status",
        "transaction_amount",
        "transaction_date",
    ),
    business_date="transaction_date",
    amount="transaction_amount",
)

FEEDS = (CUSTOMERS, POLICIES, CLAIMS, TRANSACTIONS)
RAW_TABLES = tuple(feed.raw_table for feed in FEEDS)

_CHANGE_COLUMNS = {
    "update_id": "bigint",
    "changed_at": "timestamp_ntz",
    "change_type": "string",
}

SOURCE_TABLES: Mapping[str, Mapping[str, str]] = {
    **{
        feed.raw_table: {**feed.columns, "loaded_at": "timestamp_ntz"} for feed in FEEDS
    },
    "claim_updates": {**_CHANGE_COLUMNS, **CLAIMS.columns},
    "policy_updates": {**_CHANGE_COLUMNS, **POLICIES.columns},
    "extract_lines": {
        "file_id": "bigint",
        "feed": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}


def source_schema(table: str) -> str:
    """Return the schema of a source table as a DDL string."""
    if table not in SOURCE_TABLES:
        raise ValueError(
            f"unknown source table {table!r}; choose from {list(SOURCE_TABLES)}"
        )
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SOURCE_TABLES[table].items()
    )
