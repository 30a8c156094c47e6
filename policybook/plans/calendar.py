"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from policybook.functions.dates import explode_date_range

FIRST_CALENDAR_DAY = date(2018, 1, 1)
LAST_CALENDAR_DAY = date(2028, 12, 31)

# SQL expressions that derive each attribute from date_day. Weeks are ISO weeks; Sunday is day 0.
CALENDAR_ATTRIBUTES = {
    "year_number": "bigint(year(date_day))",
    "quarter_number": "bigint(quarter(date_day))",
    "month_number": "bigint(month(date_day))",
    "month_name": "date_format(date_day, 'MMMM')",
    "day_of_month": "bigint(dayofmonth(date_day))",
    "day_of_year": "bigint(dayofyear(date_day))",
    "day_of_week": "bigint(dayofweek(date_day) - 1)",
    "day_name": "date_format(date_day, 'EEEE')",
    "week_of_year": "bigint(weekofyear(date_day))",
    "is_weekend": "weekday(date_day) >= 5",
    "year_month": "date_format(date_day, 'yyyy-MM')",
    "year_quarter": "date_format(date_day, 'yyyy-QQQ')",
}


def dim_dates(
    spark: SparkSession,
    start_date: date = FIRST_CALENDAR_DAY,
    end_date: date = LAST_CALENDAR_DAY,
) -> DataFrame:
    """Return one row of calendar attributes per day from ``start_date`` through ``end_date``."""
    dates_df = spark.range(0, 1, 1, 1).select(
        explode_date_range(start_date, end_date).alias("date_day")
    )
    return dates_df.withColumns(
        {name: expr(sql) for name, sql in CALENDAR_ATTRIBUTES.items()}
    )
