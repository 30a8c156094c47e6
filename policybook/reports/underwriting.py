"""Underwriting reports: losses by month, customer and policy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_remove,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    last_day,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
)

from policybook.functions import labels
from policybook.functions.logic import all_not_null
from policybook.functions.money import (
    MONEY_TOTAL_TYPE,
    or_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from policybook.functions.numbers import floor_div, ceil_div
from policybook.operators.frames import union_all
from policybook.operators.joins import skew_safe_join
from policybook.operators.skew import materialize_unless_small
from policybook.operators.windows import ordered_window, running_sum
from policybook.plans.staging import Book

TERM_DAYS = 365


def earned_loss_ratio(book: Book) -> DataFrame:
    """Compute the monthly loss ratio of first-year policies on daily pro rata earned premium.

    Policies with the same type and start date share an earning schedule, so they are
    pre-aggregated before being exploded across the 13 calendar months a term can span.
    """
    term_start = col("policy_start_date")
    term_end = date_add(term_start, TERM_DAYS - 1)
    policies = book.policies.filter(
        term_start.isNotNull() & (col("annual_premium_amount") > 0)
    )

    month_start = col("month_start")
    earned_days = (
        datediff(
            least(term_end, last_day(month_start)), greatest(term_start, month_start)
        )
        + 1
    )
    monthly_exposure = (
        policies.groupBy("policy_type", "policy_start_date")
        .agg(
            count("*").alias("policies"),
            F.sum("annual_premium_amount").alias("premium"),
        )
        .withColumn("months_in", explode(sequence(lit(0), lit(12))))
        .withColumn("month_start", add_months(trunc(term_start, "month"), "months_in"))
        .filter(month_start <= term_end)
        .select(
            "policy_type",
            "month_start",
            (earned_days * col("policies")).alias("exposure_days"),
            (earned_days * col("premium")).alias("premium_days"),
        )
    )

    policy_terms = policies.groupBy(
        "policy_id", "policy_type", "policy_start_date"
    ).count()
    paid_losses = (
        skew_safe_join(
            book.claims.filter(labels.is_settled()), policy_terms, "policy_id", "inner"
        )
        .filter(col("claim_date").between(term_start, term_end))
        .select(
            "policy_type",
            trunc("claim_date", "month").alias("month_start"),
            (col("settlement_amount") * col("count")).alias("paid"),
        )
    )
    return (
        union_all([monthly_exposure, paid_losses])
        .groupBy("policy_type", "month_start")
        .agg(
            F.sum("exposure_days").alias("exposure_days"),
            safe_divide(F.sum("premium_days"), lit(TERM_DAYS)).alias("earned_premium"),
            sum_or_zero("paid").alias("settlement_paid"),
        )
        .withColumn(
            "earned_loss_ratio", safe_divide("settlement_paid", "earned_premium")
        )
    )


def top_loss_customers(book: Book, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers with the highest settled payouts in each state.

    Customer and policy rows are deduplicated so that duplicates cannot inflate payouts. Spark keeps
    only each task's top N rows before the shuffle, which avoids a full sort of a large state.
    """
    policies = book.policies.select("policy_id", "customer_id").dropna()
    customer_losses = (
        skew_safe_join(
            policies.distinct(), _payouts(book), "policy_id", "inner", like=policies
        )
        .groupBy("customer_id")
        .agg(
            F.sum("claims").alias("settled_claims"),
            total("paid").alias("total_settlement_paid"),
        )
        .filter(col("total_settlement_paid") > 0)
    )
    customers = book.customers.select("customer_id", "state_code").filter(
        all_not_null("customer_id")
    )
    rank_window = Window.partitionBy("state_code").orderBy(
        desc("total_settlement_paid"), "customer_id"
    )
    return (
        skew_safe_join(
            customers.distinct(),
            customer_losses,
            "customer_id",
            "inner",
            like=customers,
        )
        .select(
            "state_code",
            row_number().over(rank_window).alias("loss_rank"),
            "customer_id",
            "settled_claims",
            "total_settlement_paid",
        )
        .filter(col("loss_rank") <= top_n)
    )


def loss_concentration(book: Book) -> DataFrame:
    """Aggregate payouts by policy percentile, highest payouts first.

    Policies with equal payouts are interchangeable, so only distinct amounts are ranked. Each
    amount covers a range of ranks, which is allocated across the percentiles it overlaps. This
    avoids sorting the many policies with no payouts.
    """
    policy_ids = book.policies.select("policy_id").dropna()
    payout_counts = (
        policy_ids.distinct()
        .join(_payouts(book), "policy_id", "left")
        .groupBy(or_zero("paid").alias("payout"))
        .agg(count("*").alias("policies"))
        .withColumn("costliest_first", -col("payout"))
    )
    payout_counts = materialize_unless_small(payout_counts, policy_ids)
    total_policies = col("all_policies")
    last_rank = col("through")
    rank_offset = last_rank - col("policies")

    def get_percentile(zero_based_rank: Column) -> Column:
        return floor_div(zero_based_rank * 100, total_policies) + 1

    def get_max_rank(percentile: Column) -> Column:
        return ceil_div(percentile * total_policies, 100)

    percentile = col("percentile")
    overlap = least(last_rank, get_max_rank(percentile)) - greatest(
        rank_offset, get_max_rank(percentile - 1)
    )
    window_aggs = {"through": running_sum(col("policies"))}
    percentiles = (
        ordered_window(payout_counts, [], ["costliest_first"], window_aggs)
        .withColumn("all_policies", payout_counts.agg(F.sum("policies")).scalar())
        .withColumn(
            "percentile",
            explode(
                sequence(get_percentile(rank_offset), get_percentile(last_rank - 1))
            ),
        )
        .withColumn("share", overlap)
        .filter(col("share") > 0)
        .groupBy(percentile.cast("int").alias("percentile"))
        .agg(
            F.sum("share").alias("policy_count"),
            total(col("payout") * col("share")).alias("total_settlement_paid"),
            F.min("payout").cast(MONEY_TOTAL_TYPE).alias("smallest_payout"),
        )
    )
    # Unpartitioned windows are safe here because at most 100 rows remain.
    paid = F.sum("total_settlement_paid")
    cumulative_share = safe_divide(
        paid.over(Window.orderBy("percentile")), paid.over(Window.partitionBy())
    )
    return percentiles.withColumn("cumulative_share", cumulative_share)


def coverage_exhaustion(book: Book) -> DataFrame:
    """Return policies whose cumulative payouts reached their coverage, with the first such date.

    Payouts are pre-aggregated by day, so the window sorts at most one row per day even for a
    policy with many claims.
    """
    coverage_limits = (
        book.policies.groupBy("policy_id")
        .agg(F.max("coverage_amount").alias("coverage_amount"))
        .filter(col("coverage_amount") > 0)
    )
    policy_window = Window.partitionBy("policy_id").orderBy("settlement_date")
    running_totals = (
        book.claims.filter(labels.is_settled())
        .filter(all_not_null("policy_id", "settlement_date", "settlement_amount"))
        .groupBy("policy_id", "settlement_date")
        .agg(F.sum("settlement_amount").alias("paid"), count("*").alias("claims"))
        .select(
            "policy_id",
            "paid",
            struct(
                col("settlement_date").alias("exhausted_on"),
                F.sum("paid")
                .over(policy_window)
                .cast(MONEY_TOTAL_TYPE)
                .alias("paid_by_then"),
                F.sum("claims").over(policy_window).alias("claims_by_then"),
            ).alias("day"),
        )
    )
    exhausted_day = when(col("day.paid_by_then") >= col("coverage_amount"), col("day"))
    return (
        running_totals.join(coverage_limits, "policy_id")
        .groupBy("policy_id", "coverage_amount")
        .agg(F.min(exhausted_day).alias("day"), total("paid").alias("total_paid"))
        .filter(all_not_null("day"))
        .select("policy_id", "coverage_amount", "day.*", "total_paid")
    )


def holding_pairs(policies: DataFrame) -> DataFrame:
    """Compute attach rate and lift for pairs of active policy types held by the same customer.

    Customers are first counted by basket, the distinct set of policy types they hold. Pairs are
    generated from these few baskets rather than per customer or policy.
    """
    active_policies = (
        policies.filter(labels.is_active())
        .select("customer_id", "policy_type")
        .dropna()
    )
    baskets = (
        active_policies.groupBy("customer_id")
        .agg(sort_array(collect_set("policy_type")).alias("lines"))
        .groupBy("lines")
        .agg(count("*").alias("customers"))
    )
    baskets = materialize_unless_small(baskets)
    basket_items = baskets.withColumn("policy_type", explode("lines"))
    type_counts = basket_items.groupBy("policy_type").agg(
        F.sum("customers").alias("type_customers")
    )
    pair_counts = (
        basket_items.withColumn(
            "other_type", explode(array_remove("lines", col("policy_type")))
        )
        .groupBy("policy_type", "other_type")
        .agg(F.sum("customers").alias("both_customers"))
    )
    attach_rate = safe_divide("both_customers", "type_customers")
    base_rate = safe_divide("other_customers", baskets.agg(F.sum("customers")).scalar())
    return (
        pair_counts.join(type_counts, "policy_type")
        .join(type_counts.toDF("other_type", "other_customers"), "other_type")
        .select(
            "policy_type",
            "other_type",
            "both_customers",
            "type_customers",
            attach_rate.alias("attach_rate"),
            (attach_rate / base_rate).alias("lift"),
        )
    )


def _payouts(book: Book) -> DataFrame:
    """Return the settled claim count and total payout for each policy."""
    return (
        book.claims.filter(labels.is_settled())
        .groupBy("policy_id")
        .agg(count("*").alias("claims"), F.sum("settlement_amount").alias("paid"))
    )
