"""Freshness and volume monitoring for feed loads."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, to_date, when

from policybook.functions.dates import hours_between
from policybook.operators.frames import union_all
from policybook.operators.series import daily_totals
from policybook.sources.schemas import Feed

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48
LATE_AFTER_DAYS = 7
BASELINE_DAYS = 28


def freshness(raw_tables: Mapping[Feed, DataFrame], checked_at: datetime) -> DataFrame:
    """Report each raw table's time since last load and its lag from business date to load date."""

    def compute_load_stats(feed: Feed, df: DataFrame) -> DataFrame:
        business_date = col(feed.business_date) if feed.business_date else lit(None)
        delay_days = datediff(to_date("loaded_at"), business_date)
        return df.select(
            lit(feed.raw_table).alias("table_name"),
            count("*").alias("row_count"),
            F.max("loaded_at").alias("last_loaded_at"),
            count_if(delay_days > LATE_AFTER_DAYS).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )

    now = lit(checked_at.isoformat()).cast("timestamp_ntz")
    age_hours = hours_between(col("last_loaded_at"), now)
    status = when(age_hours <= WARN_AFTER_HOURS, "pass").when(
        age_hours <= ERROR_AFTER_HOURS, "warn"
    )
    return union_all(
        compute_load_stats(feed, df) for feed, df in raw_tables.items()
    ).select(
        "table_name",
        "row_count",
        "last_loaded_at",
        age_hours.alias("age_hours"),
        status.otherwise("error").alias("status"),
        "late_rows",
        "max_delay_days",
    )


def volume_alerts(
    raw_tables: Mapping[Feed, DataFrame], start_date: date, end_date: date
) -> DataFrame:
    """Count rows loaded per day, flagging deviations over 50% from the prior four weeks' mean."""
    lookback_start = start_date - timedelta(days=BASELINE_DAYS)
    daily_counts_df = union_all(
        daily_totals(
            df,
            [],
            to_date("loaded_at"),
            {"row_count": lit(1)},
            lookback_start,
            end_date,
        ).withColumn("table_name", lit(feed.raw_table))
        for feed, df in raw_tables.items()
    )
    table_window = Window.partitionBy("table_name").orderBy("date_day")
    baseline_sum = F.sum("row_count").over(table_window.rowsBetween(-BASELINE_DAYS, -1))
    # Use integer arithmetic, so that a count exactly at a threshold raises no alert.
    scaled_count = 2 * BASELINE_DAYS * col("row_count")
    alert = (
        when(scaled_count < baseline_sum, "low")
        .when(scaled_count > 3 * baseline_sum, "high")
        .otherwise("ok")
    )
    return daily_counts_df.select(
        "table_name",
        col("date_day").alias("load_day"),
        "row_count",
        (baseline_sum / BASELINE_DAYS).alias("baseline"),
        alert.alias("alert"),
    ).filter(col("load_day") >= start_date)
