"""Forecast a year of daily claim counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofweek,
    dayofyear,
    greatest,
    lag,
    lit,
    month,
    when,
)

from policybook.functions.money import or_zero, safe_divide
from policybook.models.evaluation import FitResult, compare_errors
from policybook.operators.frames import sum_by
from policybook.operators.series import daily_history
from policybook.reports.claims import YEAR_BEFORE_DAYS

MIN_HISTORY_CLAIMS = 100
# Weight of each year of history relative to the following year.
YEARLY_DECAY = 0.5
# Smoothing pseudocount: a weekday or month with fewer claims keeps a seasonal factor near 1.
CREDIBLE_CLAIMS = 10


def forecast_claim_volumes(claims_df: DataFrame, year: int) -> FitResult:
    """Forecast daily claim counts per category for ``year``, using all prior years.

    The forecast is a linear trend through the yearly means, multiplied by weekday and month
    seasonal factors. Older years are down-weighted so that neither early history nor outlier
    dates dominate the fit. The baseline is seasonal naive: the same weekday one year earlier.
    """
    category_window = Window.partitionBy("claim_category")
    counts_df = sum_by(claims_df, ["claim_category", "claim_date"], {"filed": lit(1)})
    history_count = F.sum(when(F.year("claim_date") < year, col("filed"))).over(
        category_window
    )
    daily_df = daily_history(
        counts_df.withColumn("history", history_count).filter(
            col("history") >= MIN_HISTORY_CLAIMS
        ),
        ["claim_category"],
        col("claim_date"),
        {"actual_claims": col("filed")},
        date(year, 12, 31),
    )

    year_offset = F.year("date_day") - year
    actual = col("actual_claims")
    weight = when(year_offset < 0, F.pow(lit(YEARLY_DECAY), -1 - year_offset))

    def weighted_sum(value: Column, window: WindowSpec = category_window) -> Column:
        return F.sum(weight * value).over(window)

    centred_years = year_offset - weighted_sum(year_offset) / weighted_sum(lit(1))
    years = col("years")
    slope = or_zero(safe_divide(weighted_sum(years * actual), weighted_sum(years**2)))
    level = weighted_sum(actual) / weighted_sum(lit(1))
    trend = level + slope * (years + dayofyear("date_day") / 366 - 0.5)

    def apply_seasonality(season: Column) -> Column:
        season_window = Window.partitionBy("claim_category", season)
        forecast = col("forecast_claims")
        observed = weighted_sum(actual, season_window) + CREDIBLE_CLAIMS
        return (
            forecast
            * observed
            / (weighted_sum(forecast, season_window) + CREDIBLE_CLAIMS)
        )

    baseline = lag(actual, YEAR_BEFORE_DAYS, 0).over(
        category_window.orderBy("date_day")
    )
    results_df = (
        daily_df.withColumns({"baseline_claims": baseline, "years": centred_years})
        .withColumn("forecast_claims", greatest(trend, lit(0.0)))
        .withColumn("forecast_claims", apply_seasonality(dayofweek("date_day")))
        .withColumn("forecast_claims", apply_seasonality(month("date_day")))
        .filter(F.year("date_day") == year)
        .select(
            "claim_category",
            "date_day",
            "actual_claims",
            "baseline_claims",
            "forecast_claims",
        )
    )
    errors = compare_errors(
        "mean squared error",
        (col("forecast_claims") - col("actual_claims")) ** 2,
        (col("baseline_claims") - col("actual_claims")) ** 2,
    )
    return FitResult(results_df, lambda df: df.agg(*errors))
