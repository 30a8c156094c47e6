"""Portfolio reports built on the marts: loss ratios, active policies and settlement time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    lit,
    when,
    year,
)

from policybook.functions.money import (
    MONEY_TOTAL_TYPE,
    or_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from policybook.functions.numbers import mean_to_one_decimal
from policybook.operators.frames import sum_by, union_all
from policybook.operators.joins import skew_safe_join
from policybook.plans.marts import CUSTOMER_ATTRIBUTES, MART_FEEDS, Marts

TOTAL_LABEL = "ALL"


def loss_ratio_by_type(marts: Marts) -> DataFrame:
    """Return the ratio of settled payouts to written premium by line of business, highest first.

    Payouts are aggregated per policy before the join, so multiple claims on a policy do not
    double-count its premium. Policies of every status are included.
    """
    payouts = marts.per_policy(
        "fct_claims", {"paid": col("settlement_amount")}, where=col("is_settled_claim")
    )
    totals_by_type = (
        skew_safe_join(marts.table("fct_policies"), payouts, "policy_id")
        .groupBy("policy_type")
        .agg(
            count("*").alias("policy_count"),
            total("annual_premium_amount").alias("total_annual_premium"),
            sum_or_zero("paid").alias("total_settlement_paid"),
        )
    )
    return with_loss_ratio(totals_by_type).orderBy(
        desc_nulls_last("loss_ratio"), "policy_type"
    )


def with_loss_ratio(totals: DataFrame) -> DataFrame:
    """Set ``loss_ratio`` from the payout and premium totals."""
    return totals.withColumn(
        "loss_ratio", safe_divide("total_settlement_paid", "total_annual_premium")
    )


def active_policy_rollup(marts: Marts) -> DataFrame:
    """Count active policies by line of business, with a grand total row."""
    active_policies = marts.table("fct_policies", col("is_active_policy"))
    policy_count = or_zero(F.sum("count")).alias("active_policy_count")
    return _with_total_row(
        active_policies.groupBy("policy_type").count(), "policy_type", [policy_count]
    )


def settlement_time_rollup(marts: Marts) -> DataFrame:
    """Summarize the recorded ``days_to_settlement`` of settled claims, by category and overall."""
    days = col("days_to_settlement")
    weight = col("copies")
    category_stats = (
        marts.weighted("fct_claims", col("is_settled_claim"))
        .groupBy("claim_category")
        .agg(
            F.sum(weight).alias("claims"),
            F.sum(when(days.isNotNull(), weight)).alias("timed"),
            F.sum(days * weight).alias("days"),
            F.min(days).alias("fastest"),
            F.max(days).alias("slowest"),
        )
    )
    agg_exprs = [
        or_zero(F.sum("claims")).alias("settled_claim_count"),
        mean_to_one_decimal(F.sum("days"), F.sum("timed")).alias(
            "avg_days_to_settlement"
        ),
        F.min("fastest").alias("min_days_to_settlement"),
        F.max("slowest").alias("max_days_to_settlement"),
    ]
    return _with_total_row(category_stats, "claim_category", agg_exprs)


def customer_360(marts: Marts) -> DataFrame:
    """Return each customer's policy, claim and transaction totals, highest loss ratio first.

    Unlike the policy summary, this includes settlements and transactions of every status.
    """
    policy_measures = {
        "policy_count": lit(1),
        "active_policy_count": col("is_active_policy").cast("int"),
        "total_annual_premium": col("annual_premium_amount"),
        "total_coverage": col("coverage_amount"),
    }
    claim_measures = {
        "claim_count": lit(1),
        "total_claim_amount": col("claim_amount"),
        "total_settlement_paid": col("settlement_amount"),
    }
    transaction_measures = {
        "transaction_count": lit(1),
        "total_transaction_amount": col("transaction_amount"),
    }

    enriched_customers = customers = marts.table("dim_customers")
    for totals in (
        sum_by(marts.table("fct_policies"), ["customer_id"], policy_measures),
        marts.per_customer("fct_claims", claim_measures),
        marts.per_customer("fct_transactions", transaction_measures),
    ):
        enriched_customers = skew_safe_join(
            enriched_customers, totals, "customer_id", like=customers
        )
    measure_columns = [
        or_zero(name)
        .cast("bigint" if name.endswith("_count") else MONEY_TOTAL_TYPE)
        .alias(name)
        for name in (*policy_measures, *claim_measures, *transaction_measures)
    ]
    return (
        enriched_customers.select(
            "customer_id", "customer_name", *CUSTOMER_ATTRIBUTES, *measure_columns
        )
        .withColumn(
            "customer_loss_ratio",
            safe_divide("total_settlement_paid", "total_annual_premium"),
        )
        .orderBy(desc_nulls_last("customer_loss_ratio"), "customer_id", "customer_name")
    )


def loss_ratio_by_premium_basis(marts: Marts) -> DataFrame:
    """Return loss ratios on written and collected premium, by line of business and start year."""
    amount_columns = {
        "written_premium": "annual_premium_amount",
        "collected_premium": "total_net_premium_collected",
        "total_settlement_amount": "total_settlement_paid",
    }
    return (
        marts.policy_summary(
            "policy_type", "policy_start_date", *amount_columns.values()
        )
        .groupBy("policy_type", year("policy_start_date").alias("start_year"))
        .agg(*[total(column).alias(name) for name, column in amount_columns.items()])
        .withColumn(
            "written_loss_ratio",
            safe_divide("total_settlement_amount", "written_premium"),
        )
        .withColumn(
            "collected_loss_ratio",
            safe_divide("total_settlement_amount", "collected_premium"),
        )
    )


def facts_by_calendar(marts: Marts, attributes: Sequence[str]) -> DataFrame:
    """Return each fact table's row count and total amount by date dimension attributes.

    Rows whose date is null or outside the date dimension are grouped under null attributes.
    """
    return (
        _facts_by_day(marts)
        .join(broadcast(marts.table("dim_dates")), "date_day", "left")
        .groupBy("fact", *attributes)
        .agg(
            F.sum("row_count").alias("row_count"),
            total("total_amount").alias("total_amount"),
        )
    )


def calendar_activity(marts: Marts) -> DataFrame:
    """Return the date dimension with daily counts of policy starts, claims and transactions."""
    count_columns = {
        "policies": "policies_started",
        "claims": "claims_filed",
        "transactions": "transactions_recorded",
    }
    daily_counts = (
        _facts_by_day(marts)
        .groupBy("date_day")
        .pivot("fact", list(count_columns))
        .sum("row_count")
    )
    return (
        marts.table("dim_dates")
        .join(daily_counts, "date_day", "left")
        .fillna(0, subset=list(count_columns))
        .withColumnsRenamed(count_columns)
    )


def _facts_by_day(marts: Marts) -> DataFrame:
    facts = {
        "fct_policies": marts.table("fct_policies").withColumn("copies", lit(1)),
        "fct_claims": marts.weighted("fct_claims"),
        "fct_transactions": marts.weighted("fct_transactions"),
    }

    def to_common_schema(table_name: str) -> DataFrame:
        feed = MART_FEEDS[table_name]
        return facts[table_name].select(
            lit(feed.name).alias("fact"),
            col(feed.business_date).alias("date_day"),
            "copies",
            col(feed.staged_name(feed.amount)).alias("amount"),
        )

    # Grouping by the weight (``copies``) as well avoids a decimal multiplication on every row.
    return (
        union_all(map(to_common_schema, facts))
        .groupBy("fact", "date_day", "copies")
        .agg(
            (count("*") * col("copies")).alias("row_count"),
            (F.sum("amount") * col("copies")).alias("total_amount"),
        )
    )


def _with_total_row(
    df: DataFrame, group_column: str, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate by ``group_column``, add a grand total row and sort by that column.

    ``rollup`` would return no total row for an empty table. A null group is also labelled
    ``TOTAL_LABEL`` but remains a separate row.
    """
    aggregated = union_all(
        [df.groupBy(group_column).agg(*agg_exprs), df.agg(*agg_exprs)]
    )
    return aggregated.fillna({group_column: TOTAL_LABEL}).orderBy(group_column)
