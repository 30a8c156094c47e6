"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, expr, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of all true conditions."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )


def first_matching_condition_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*[when(cond, name) for name, cond in conditions.items()])
