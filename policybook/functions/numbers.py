"""Integer arithmetic that avoids floating-point errors at rounding boundaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, when


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding down."""
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def mean_to_one_decimal(total: Column, count: Column) -> Column:
    """Round ``total / count`` to one decimal, half away from zero; null if ``count`` is 0."""
    tenths = floor_div(20 * F.abs(total) + count, 2 * nullif(count, lit(0)))
    return when(total < 0, -tenths).otherwise(tenths) / 10
