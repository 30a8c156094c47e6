"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import explode, lit, sequence, trunc

TIME_GRAINS = ("day", "week", "month", "quarter", "year")

# Snapshot date of the source tables; reports value open business as of this date.
VALUATION_DATE = date(2025, 12, 31)
# Start date for daily reports.
REPORT_START_DATE = date(2018, 1, 1)


def period_start(day: Column, grain: str) -> Column:
    """Truncate ``day`` to the start of its ``grain`` period. Weeks start on Monday."""
    if grain not in TIME_GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; choose from {TIME_GRAINS}")
    return day if grain == "day" else trunc(day, grain)


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the period ends on {end_date}, before it begins on {start_date}"
        )
    return explode(sequence(lit(start_date), lit(end_date)))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(24,6)").cast("double") / 3600
