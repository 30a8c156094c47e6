"""Audits beyond the declared checks: reconciliation, claim consistency and label variants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
    year,
)

from policybook.functions import labels
from policybook.functions.logic import any_of, all_not_null, matching_condition_names
from policybook.functions.money import sum_or_zero
from policybook.functions.numbers import ceil_div
from policybook.operators.frames import explode_records, sum_by, union_all
from policybook.operators.joins import skew_safe_join
from policybook.operators.skew import materialize_unless_small, shuffle_partitions
from policybook.plans.marts import Marts, summary_measures
from policybook.plans.staging import Book

RECONCILED_AMOUNTS = (
    "annual_premium_amount",
    "total_claim_amount",
    "total_settlement_paid",
    "total_net_premium_collected",
)
LABEL_COLUMNS = (
    "state",
    "customer_segment",
    "policy_type",
    "policy_status",
    "claim_category",
    "claim_status",
    "transaction_type",
    "transaction_status",
)


def reconcile_summary(book: Book, marts: Marts) -> DataFrame:
    """Reconcile each amount between the source rows and the policy summary.

    ``source_total - unmatched_total + repeated_total`` must equal ``summary_total``. The first
    three are computed from the staged tables alone and the last is read from the summary, so a
    stale or incorrect summary shows up as a discrepancy.
    """
    premium_col, claimed_col, settled_col, collected_col = RECONCILED_AMOUNTS
    customer_counts_df = book.customers.groupBy("customer_id").agg(
        count("*").alias("holder_rows")
    )
    customer_fanout = coalesce("holder_rows", lit(1))
    policy_totals_df = sum_by(
        skew_safe_join(book.policies, customer_counts_df, "customer_id"),
        ["policy_id"],
        {
            "policy_rows": lit(1),
            "summary_rows": customer_fanout,
            premium_col: col(premium_col),
            "repeated_premium": col(premium_col) * (customer_fanout - 1),
        },
    )
    policy_totals_df = materialize_unless_small(policy_totals_df, book.policies)
    claim_measures = summary_measures("fct_claims")
    cash_measures = summary_measures("fct_transactions")
    claims_df = sum_by(
        book.claims,
        ["policy_id"],
        {n: claim_measures[n] for n in (claimed_col, settled_col)},
    )
    cash_df = sum_by(
        book.transactions, ["policy_id"], {collected_col: cash_measures[collected_col]}
    )

    total_fanout = col("policy_rows") * col("summary_rows")

    def reconcile(totals_df: DataFrame, *amount_cols: str) -> DataFrame:
        return totals_df.join(policy_totals_df, "policy_id", "left").select(
            explode_records(
                {
                    "measure": name,
                    "source_total": col(name),
                    "unmatched_total": when(total_fanout.isNull(), col(name)),
                    "repeated_total": col(name) * (total_fanout - 1),
                }
                for name in amount_cols
            )
        )

    premium_df = policy_totals_df.select(
        lit(premium_col).alias("measure"),
        col(premium_col).alias("source_total"),
        col("repeated_premium").alias("repeated_total"),
    )
    summary_df = (
        marts.policy_summary(*RECONCILED_AMOUNTS)
        .agg(*[sum_or_zero(name).alias(name) for name in RECONCILED_AMOUNTS])
        .unpivot([], list(RECONCILED_AMOUNTS), "measure", "summary_total")
    )
    total_cols = ("source_total", "unmatched_total", "repeated_total", "summary_total")
    dfs = [
        premium_df,
        reconcile(claims_df, claimed_col, settled_col),
        reconcile(cash_df, collected_col),
        summary_df,
    ]
    return (
        union_all(dfs)
        .groupBy("measure")
        .agg(*[sum_or_zero(c).alias(c) for c in total_cols])
    )


def inconsistent_claims(book: Book) -> DataFrame:
    """Check claims against their own fields and their policy, returning one row per violation.

    Duplicate policy rows resolve to the most lenient terms: the earliest start date and the
    maximum coverage.
    """
    policy_terms_df = book.policies.groupBy("policy_id").agg(
        F.min("policy_start_date").alias("started_on"),
        F.max("coverage_amount").alias("coverage"),
    )
    claim_amount = col("claim_amount")
    settlement_amount = col("settlement_amount")
    settlement_cols = ("settlement_date", "settlement_amount", "days_to_settlement")
    violations: dict[str, Column] = {
        "days_mismatch": col("days_to_settlement")
        != datediff("settlement_date", "claim_date"),
        "before_policy_start": col("claim_date") < col("started_on"),
        "over_coverage": claim_amount > col("coverage"),
        "overpaid": settlement_amount > claim_amount,
        "paid_unsettled": ~labels.is_settled() & (settlement_amount > 0),
        "settled_incomplete": labels.is_settled()
        & any_of(isnull(c) for c in settlement_cols),
    }
    return (
        skew_safe_join(book.claims, policy_terms_df, "policy_id")
        .filter(any_of(violations.values()))
        .select(
            "claim_id",
            "policy_id",
            explode(matching_condition_names(violations)).alias("finding"),
        )
    )


def audit_sample(
    claims_df: DataFrame, percent: int = 2, min_per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Return an exact-size stratified sample of settled claims, with sampling weights.

    The claims with the lowest seeded hashes in each category and filing year are selected, so the
    sample does not depend on row order. Hashes are first counted in equal-width buckets; only the
    buckets that contain sampled claims are ranked, each in its own window partition.
    """
    stratum_cols = ["claim_category", "filing_year"]
    bucket_bits = max(8, shuffle_partitions(claims_df.sparkSession).bit_length())
    population_df = (
        claims_df.filter(labels.is_settled() & col("claim_id").isNotNull())
        .select("claim_category", year("claim_date").alias("filing_year"), "claim_id")
        .distinct()
    )
    population_df = (
        materialize_unless_small(population_df)
        .withColumn("ticket", xxhash64(lit(seed), *stratum_cols, "claim_id"))
        .withColumn("ticket_range", shiftright("ticket", 64 - bucket_bits))
    )

    stratum_window = Window.partitionBy(*stratum_cols)
    stratum_size = F.sum("count").over(stratum_window)
    target_size = greatest(ceil_div(stratum_size * percent, 100), lit(min_per_stratum))
    rank_offset = F.sum("count").over(stratum_window.orderBy("ticket_range")) - col(
        "count"
    )
    selected_buckets_df = (
        population_df.groupBy(*stratum_cols, "ticket_range")
        .count()
        .select(
            *stratum_cols,
            "ticket_range",
            stratum_size.alias("stratum_size"),
            least(stratum_size, target_size).alias("sample_size"),
            rank_offset.alias("lower_tickets"),
        )
        .filter(col("lower_tickets") < col("sample_size"))
    )
    bucket_keys = [*stratum_cols, "ticket_range"]
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("ticket", "claim_id")
    )
    return (
        skew_safe_join(
            population_df,
            materialize_unless_small(selected_buckets_df),
            bucket_keys,
            "inner",
            null_safe=True,
        )
        .withColumn("rank", col("lower_tickets") + rank_in_bucket)
        .filter(col("rank") <= col("sample_size"))
        .select(
            *stratum_cols,
            "claim_id",
            "stratum_size",
            "sample_size",
            (col("stratum_size") / col("sample_size")).alias("weight"),
        )
    )


def label_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find labels that differ from their most frequent spelling only in case or whitespace.

    Labels are matched exactly, so these rows are silently excluded from their intended filters and
    groups. The result gives each variant's row count and the spelling the source should send.
    """
    label_counts_df = union_all(
        df.unpivot(
            [], [c for c in df.columns if c in LABEL_COLUMNS], "column_name", "spelling"
        )
        .filter(all_not_null("spelling"))
        .groupBy(lit(table).alias("table_name"), "column_name", "spelling")
        .agg(count("*").alias("row_count"))
        for table, df in tables.items()
    )
    normalized_label = labels.normalize_label(col("spelling"))
    frequency_window = Window.partitionBy(
        "table_name", "column_name", normalized_label
    ).orderBy(desc("row_count"), "spelling")
    return label_counts_df.select(
        "*",
        first("spelling").over(frequency_window).alias("usual_spelling"),
        first("row_count").over(frequency_window).alias("usual_row_count"),
    ).filter(col("spelling") != col("usual_spelling"))
