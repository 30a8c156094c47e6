"""The star schema: two dimension tables and four fact tables.

Child tables are always aggregated to their parent's grain before joining. This prevents join
fan-out between a policy's claims, transactions and premium.

Keys are checked but not enforced. A claim or transaction appears in its fact once per policy row
with a matching ``policy_id``, or once with a null customer if there is no match. Totals follow the
facts, so duplicate policy ids inflate them; ``summary_reconciliation`` shows by how much.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from policybook.functions import labels
from policybook.functions.logic import all_not_null
from policybook.functions.money import MONEY_TOTAL_TYPE, or_zero
from policybook.operators.frames import sum_by, sum_columns
from policybook.operators.joins import skew_safe_join, join_parents
from policybook.operators.sizing import small_tasks
from policybook.operators.skew import materialize_unless_small
from policybook.plans.calendar import CALENDAR_ATTRIBUTES, dim_dates
from policybook.plans.descriptions import with_column_comments
from policybook.plans.staging import Book
from policybook.sources.schemas import (
    CLAIMS,
    CUSTOMERS,
    POLICIES,
    RAW_TABLES,
    TRANSACTIONS,
)
from policybook.sources.warehouse import Snapshot, Transaction, Warehouse

CUSTOMER_ATTRIBUTES = ("state_code", "customer_segment", "age_band")

# The aggregate columns that each fact contributes to the policy summary, with their data types.
POLICY_TOTALS = {
    "fct_transactions": {
        "total_premium_paid": MONEY_TOTAL_TYPE,
        "total_premium_adjustments": MONEY_TOTAL_TYPE,
        "total_net_premium_collected": MONEY_TOTAL_TYPE,
        "transaction_count": "bigint",
    },
    "fct_claims": {
        "claim_count": "bigint",
        "settled_claim_count": "bigint",
        "total_claim_amount": MONEY_TOTAL_TYPE,
        "total_settlement_paid": MONEY_TOTAL_TYPE,
    },
}

MART_COLUMNS = {
    "dim_customers": (
        "customer_id",
        "customer_name",
        "state_code",
        "age",
        "age_band",
        "customer_segment",
    ),
    "dim_dates": ("date_day", *CALENDAR_ATTRIBUTES),
    "fct_policies": (
        "policy_id",
        "customer_id",
        "policy_number",
        "policy_type",
        "policy_status",
        "policy_start_date",
        "coverage_amount",
        "annual_premium_amount",
        "is_active_policy",
    ),
    "fct_claims": (
        "claim_id",
        "policy_id",
        "customer_id",
        "claim_number",
        "claim_category",
        "claim_status",
        "claim_date",
        "settlement_date",
        "claim_amount",
        "settlement_amount",
        "days_to_settlement",
        "is_settled_claim",
    ),
    "fct_transactions": (
        "transaction_id",
        "policy_id",
        "customer_id",
        "transaction_type",
        "transaction_status",
        "transaction_date",
        "transaction_amount",
        "is_completed_transaction",
    ),
    "fct_policy_summary": (
        "policy_id",
        "customer_id",
        "policy_number",
        "policy_type",
        "policy_status",
        "policy_start_date",
        "is_active_policy",
        *CUSTOMER_ATTRIBUTES,
        "coverage_amount",
        "annual_premium_amount",
        *POLICY_TOTALS["fct_transactions"],
        *POLICY_TOTALS["fct_claims"],
    ),
}

# All marts except the date dimension.
BOOK_MARTS = tuple(name for name in MART_COLUMNS if name != "dim_dates")

# The source feed of each record-level mart.
MART_FEEDS = {
    "dim_customers": CUSTOMERS,
    "fct_policies": POLICIES,
    "fct_claims": CLAIMS,
    "fct_transactions": TRANSACTIONS,
}

Measures = Mapping[str, Column]


def with_derived_column(staged_df: DataFrame, mart: str) -> DataFrame:
    """Add the mart's derived column (age band or status flag) to the staged rows."""
    name, build_expr = {
        "dim_customers": ("age_band", labels.age_band),
        "fct_policies": ("is_active_policy", labels.is_active),
        "fct_claims": ("is_settled_claim", labels.is_settled),
        "fct_transactions": ("is_completed_transaction", labels.is_completed),
    }[mart]
    return staged_df.withColumn(name, build_expr())


def summary_measures(fact: str) -> dict[str, Column]:
    """Return the row-level expressions that are summed into a fact's policy totals."""
    if fact == "fct_claims":
        return {
            "claim_count": lit(1),
            "settled_claim_count": labels.is_settled().cast("int"),
            "total_claim_amount": col("claim_amount"),
            "total_settlement_paid": when(
                labels.is_settled(), col("settlement_amount")
            ),
        }
    collected_amount = when(labels.is_completed(), col("transaction_amount"))
    return {
        "total_premium_paid": when(labels.is_premium_payment(), collected_amount),
        "total_premium_adjustments": when(labels.is_adjustment(), collected_amount),
        "total_net_premium_collected": collected_amount,
        "transaction_count": lit(1),
    }


class Marts(ABC):
    """Interface for metrics and reports to read the six marts and aggregate the two child facts."""

    @abstractmethod
    def table(self, name: str, where: Column | None = None) -> DataFrame:
        """Return a mart by name. For a child fact, ``where`` must not reference ``customer_id``."""

    @abstractmethod
    def policy_summary(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Select from ``fct_policy_summary``. ``where`` is a predicate on ``fct_policies``."""

    @abstractmethod
    def weighted(self, fact: str, where: Column | None = None) -> DataFrame:
        """Return child fact rows without ``customer_id``, each representing ``copies`` rows."""

    @abstractmethod
    def per_policy(
        self,
        fact: str,
        measures: Measures,
        by: Sequence[str] = (),
        where: Column | None = None,
    ) -> DataFrame:
        """Sum the measures over a child fact, grouped by ``policy_id`` and the ``by`` columns."""

    @abstractmethod
    def per_customer(self, fact: str, measures: Measures) -> DataFrame:
        """Sum the measures over a child fact, grouped by non-null ``customer_id``."""

    def store(self, txn: Transaction, names: Iterable[str] = MART_COLUMNS) -> None:
        """Overwrite the stored marts. Loading raw tables into the same warehouse makes them stale.

        Each file of a child fact is sorted by date, so that date-range queries can skip data using
        Parquet statistics.
        """
        tables = {name: with_column_comments(self.table(name)) for name in names}
        for fact in tables.keys() & POLICY_TOTALS.keys():
            tables[fact] = tables[fact].sortWithinPartitions(
                MART_FEEDS[fact].business_date
            )
        with small_tasks(txn.spark, *tables.values()):
            txn.replace(tables, built_from=RAW_TABLES)

    def policy_totals(self, fact: str) -> DataFrame:
        """Aggregate a child fact to policy grain, including unmatched ids. Null totals become 0."""
        totals_df = self.per_policy(fact, summary_measures(fact))
        return totals_df.withColumns(_zero_filled_columns(POLICY_TOTALS[fact]))


class StoredMarts(Marts):
    """Published marts, read from a warehouse snapshot."""

    def __init__(self, snapshot: Snapshot):
        self._read = cache(snapshot.read)

    def table(self, name: str, where: Column | None = None) -> DataFrame:
        return _apply_optional_filter(self._read(name), where)

    def policy_summary(self, *columns: str, where: Column | None = None) -> DataFrame:
        return self.table("fct_policy_summary", where).select(*columns)

    def weighted(self, fact: str, where: Column | None = None) -> DataFrame:
        return self.table(fact, where).drop("customer_id").withColumn("copies", lit(1))

    def per_policy(
        self,
        fact: str,
        measures: Measures,
        by: Sequence[str] = (),
        where: Column | None = None,
    ) -> DataFrame:
        return sum_by(self.table(fact, where), ["policy_id", *by], measures)

    def per_customer(self, fact: str, measures: Measures) -> DataFrame:
        return sum_by(
            self.table(fact).filter(all_not_null("customer_id")),
            ["customer_id"],
            measures,
        )


class DerivedMarts(Marts):
    """Marts computed on demand from the staged tables of a ``Book``.

    Aggregations skip building the row-level facts. They sum the staged rows and multiply by the
    number of occurrences of the policy id, which gives the same totals with far less shuffling.
    """

    def __init__(self, book: Book):
        self._book = book
        # Reuse one DataFrame per unfiltered table, so that its keys are sampled once for all joins.
        self._whole = cache(self._derive)
        self._flagged = cache(
            lambda mart: with_derived_column(book[MART_FEEDS[mart]], mart)
        )

    def table(self, name: str, where: Column | None = None) -> DataFrame:
        return self._whole(name) if where is None else self._derive(name, where)

    def _derive(self, name: str, where: Column | None = None) -> DataFrame:
        if name not in MART_COLUMNS:
            raise LookupError(
                f"unknown mart {name!r}; choose from {list(MART_COLUMNS)}"
            )
        if name == "dim_dates":
            return _apply_optional_filter(dim_dates(self._book.spark), where)
        if name == "fct_policy_summary":
            return _apply_optional_filter(
                self.policy_summary(*MART_COLUMNS[name]), where
            )
        df = self._records(name, where)
        if name in POLICY_TOTALS:
            skew_kwargs = {
                "like": self._records(name),
                "parents_like": self.table("fct_policies"),
            }
            df = join_parents(df, self._holders, "policy_id", **skew_kwargs)
        return df.select(*MART_COLUMNS[name])

    def policy_summary(self, *columns: str, where: Column | None = None) -> DataFrame:
        policies_df = self.table("fct_policies")
        customers_df = self.table("dim_customers")
        summary_df = _apply_optional_filter(policies_df, where)
        # The joins on policy_id come first, so that they share one shuffle of the policies.
        for fact, total_types in POLICY_TOTALS.items():
            if any(column in total_types for column in columns):
                totals_df = self.per_policy(fact, summary_measures(fact))
                summary_df = skew_safe_join(
                    summary_df, totals_df, "policy_id", like=policies_df
                )
                summary_df = summary_df.withColumns(_zero_filled_columns(total_types))
        attributes_df = customers_df.select("customer_id", *CUSTOMER_ATTRIBUTES)
        return join_parents(
            summary_df,
            attributes_df,
            "customer_id",
            like=policies_df,
            parents_like=customers_df,
        ).select(*columns)

    def weighted(self, fact: str, where: Column | None = None) -> DataFrame:
        df = self._records(fact, where)
        duplicates_df = self._repeated_policy_ids
        return skew_safe_join(
            df, duplicates_df, "policy_id", like=self._records(fact)
        ).fillna({"copies": 1})

    def per_policy(
        self,
        fact: str,
        measures: Measures,
        by: Sequence[str] = (),
        where: Column | None = None,
    ) -> DataFrame:
        totals_df = sum_by(self._records(fact, where), ["policy_id", *by], measures)
        copies = coalesce("copies", lit(1))
        return totals_df.join(self._repeated_policy_ids, "policy_id", "left").select(
            "policy_id", *by, *[(col(name) * copies).alias(name) for name in measures]
        )

    def per_customer(self, fact: str, measures: Measures) -> DataFrame:
        totals_df = sum_by(self._records(fact), ["policy_id"], measures)
        policies_df = self.table("fct_policies")
        joined_df = skew_safe_join(
            self._holders.dropna(), totals_df, "policy_id", "inner", like=policies_df
        )
        return joined_df.groupBy("customer_id").agg(*sum_columns(measures))

    def _records(self, mart: str, where: Column | None = None) -> DataFrame:
        return _apply_optional_filter(self._flagged(mart), where)

    @cached_property
    def _holders(self) -> DataFrame:
        return self._book.policies.select("policy_id", "customer_id")

    @cached_property
    def _repeated_policy_ids(self) -> DataFrame:
        ids_df = self._book.policies.select("policy_id").dropna()
        duplicates_df = (
            ids_df.groupBy("policy_id")
            .agg(count("*").alias("copies"))
            .filter("copies > 1")
        )
        return materialize_unless_small(duplicates_df)


def open_marts(spark: SparkSession, path: str) -> Marts:
    """Return the marts stored at ``path`` if up to date, or derive them from its raw tables."""
    snapshot = Warehouse(spark, path).snapshot()
    if all(map(snapshot.is_current, MART_COLUMNS)):
        return StoredMarts(snapshot)
    return DerivedMarts(Book.from_source(spark, path))


def _zero_filled_columns(column_types: Mapping[str, str]) -> dict[str, Column]:
    return {
        name: or_zero(name).cast(data_type) for name, data_type in column_types.items()
    }


def _apply_optional_filter(df: DataFrame, where: Column | None) -> DataFrame:
    return df if where is None else df.filter(where)
