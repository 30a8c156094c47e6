"""Gap-filled daily totals for rolling windows and forecasts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from policybook.functions.money import or_zero
from policybook.operators.frames import sum_by, sum_columns, union_all


def daily_totals(
    df: DataFrame,
    keys: Sequence[str],
    date_col: Column,
    measures: Mapping[str, Column],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Sum the measures by group and ``date_day`` from ``start_date`` through ``end_date``.

    Missing days are filled with 0. A group is included if it has any row, even one outside the
    period; with no keys, every day is returned even for empty input. Rows are aggregated to one per
    group and day before sorting, so the period length bounds every window here and downstream.
    """
    if end_date < start_date:
        raise ValueError(
            f"the period ends on {end_date}, before it begins on {start_date}"
        )
    in_period = date_col.between(start_date, end_date)
    dated_df = df.select(
        *keys,
        when(in_period, date_col).otherwise(start_date).alias("_day"),
        *[when(in_period, value).alias(name) for name, value in measures.items()],
    )
    if not keys:
        placeholder_df = df.sparkSession.range(0, 1, 1, 1).select(
            lit(start_date).alias("_day")
        )
        dated_df = union_all([dated_df, placeholder_df])
    daily_df = dated_df.groupBy(*keys, "_day").agg(*sum_columns(measures))
    return _fill_missing_days(daily_df, keys, lit(start_date), lit(end_date))


def daily_history(
    df: DataFrame,
    keys: Sequence[str],
    date_col: Column,
    measures: Mapping[str, Column],
    end_date: date,
) -> DataFrame:
    """Return gap-filled totals like ``daily_totals``, starting at each group's earliest date."""
    daily_df = sum_by(
        df.filter(date_col <= end_date).withColumn("_day", date_col),
        [*keys, "_day"],
        measures,
    )
    return _fill_missing_days(daily_df, keys, col("_day"), lit(end_date))


def _fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], start_date: Column, end_date: Column
) -> DataFrame:
    measures = [name for name in daily_df.columns if name not in (*keys, "_day")]
    window = Window.partitionBy(*keys).orderBy("_day")
    fill_start = when(lag("_day").over(window).isNull(), start_date).otherwise(
        col("_day")
    )
    fill_end = coalesce(date_sub(lead("_day").over(window), 1), end_date)
    is_source_day = col("date_day") == col("_day")
    return (
        daily_df.withColumns({"_from": fill_start, "_to": fill_end})
        .withColumn("date_day", explode(sequence("_from", "_to")))
        .select(
            *keys,
            "date_day",
            *[or_zero(when(is_source_day, col(name))).alias(name) for name in measures],
        )
    )
