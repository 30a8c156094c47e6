"""Strict parsing of CSV records and field values.

Spark's CSV reader and casts are lenient: they accept stray quotes, padded numbers, ``1.2E+10``
and ``2024-3``. Such values indicate a broken feed, so the accepted formats are defined explicitly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

from policybook.functions.money import MONEY_TYPE

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_valid_csv_record(line: Column, field_count: int) -> Column:
    """Return whether the line has exactly ``field_count`` fields, each unquoted or fully quoted."""
    return line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}\z"
    )


def split_csv_record(line: Column) -> Column:
    """Split a well-formed CSV record into fields, preserving quotes."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def field_text(field: Column) -> Column:
    """Unquote a CSV field without trimming it, returning null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null for null or invalid input."""
    if data_type == "string":
        return text
    if data_type == "bigint":
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    if data_type == "int":
        return when(text.rlike(_NUMBER_PATTERN), _round_to_int(text))
    if data_type == MONEY_TYPE:
        return when(text.rlike(_NUMBER_PATTERN), text.try_cast(MONEY_TYPE))
    if data_type == "date":
        return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    raise ValueError(f"no rule for reading text as {data_type}")


def _round_to_int(number: Column) -> Column:
    # Round half to even. Digits after the first decimal place collapse to a single 1 unless all are
    # zero, so a value like 2.50000001 stays above the midpoint regardless of its precision.
    shortened = regexp_replace(number, r"(?<=\.[0-9])0*+[1-9][0-9]*+", "1")
    return bround(shortened.try_cast("decimal(20,2)")).try_cast("int")
