"""Reserving reports: loss development triangles and chain-ladder reserve estimates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    product,
    sequence,
    when,
    year,
)

from policybook.functions import labels
from policybook.functions.logic import all_not_null
from policybook.functions.money import or_zero, safe_divide, total, sum_or_zero

FIRST_FILING_YEAR = 2016


def development_triangle(
    claims: DataFrame, valuation_year: int, first_year: int = FIRST_FILING_YEAR
) -> DataFrame:
    """Sum settled payouts by category, filing year and development year, filling gaps with zero."""
    claim_date = col("claim_date")
    settlement_date = col("settlement_date")
    incremental_paid = (
        claims.filter(
            labels.is_settled()
            & col("settlement_amount").isNotNull()
            & (claim_date >= date(first_year, 1, 1))
            & settlement_date.between(claim_date, date(valuation_year, 12, 31))
        )
        .groupBy(
            "claim_category",
            year(claim_date).alias("filing_year"),
            (year(settlement_date) - year(claim_date)).alias("paid_in"),
        )
        .agg(count("*").alias("claims"), F.sum("settlement_amount").alias("amount"))
    )
    # An incremental amount counts towards its own development year and all later ones. Exploding
    # it across all development years yields cumulative totals and fills gaps in one aggregation.
    development_years = sequence(lit(0), valuation_year - col("filing_year"))
    payment_lag = col("paid_in")
    development_year = col("development_year")
    return (
        incremental_paid.withColumn("development_year", explode(development_years))
        .groupBy("claim_category", "filing_year", "development_year")
        .agg(
            or_zero(F.sum(when(payment_lag == development_year, col("claims")))).alias(
                "settled_claims"
            ),
            sum_or_zero(when(payment_lag == development_year, col("amount"))).alias(
                "paid"
            ),
            sum_or_zero(when(payment_lag <= development_year, col("amount"))).alias(
                "cumulative_paid"
            ),
        )
    )


def chain_ladder(triangle: DataFrame, valuation_year: int) -> DataFrame:
    """Project each filing year's ultimate losses with volume-weighted development factors.

    The age-to-age factor for a development year is the ratio of its cumulative payouts to the
    prior year's, across all filing years that have reached it. It defaults to 1 when the prior
    cumulative amount is not positive.
    """
    cumulative_paid = F.sum("cumulative_paid")
    prior_cumulative = cumulative_paid - F.sum("paid")
    is_latest_diagonal = col("filing_year") + col("development_year") == valuation_year
    age_to_age_factors = triangle.groupBy("claim_category", "development_year").agg(
        when(
            prior_cumulative > 0, safe_divide(cumulative_paid, prior_cumulative)
        ).alias("growth"),
        total(when(is_latest_diagonal, col("cumulative_paid"))).alias("paid_to_date"),
    )
    future_years_window = (
        Window.partitionBy("claim_category")
        .orderBy("development_year")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    paid_to_date = col("paid_to_date").cast("double")
    return (
        age_to_age_factors.select(
            "claim_category",
            (valuation_year - col("development_year")).alias("filing_year"),
            "paid_to_date",
            coalesce(product("growth").over(future_years_window), lit(1.0)).alias(
                "development_factor"
            ),
        )
        .filter(all_not_null("paid_to_date"))
        .withColumn("ultimate_paid", paid_to_date * col("development_factor"))
        .withColumn("reserve", col("ultimate_paid") - paid_to_date)
    )
