"""Data quality check types.

A check passes when it finds no violations. Only ``NotNull`` fails on nulls, so a missing value is
reported once rather than by every check on its column. Checks never modify data.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from policybook.functions.logic import all_not_null
from policybook.operators.joins import skew_safe_join

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """An assertion about one column of one table."""

    name: ClassVar[str]
    table: str
    column: str

    @property
    def tables(self) -> tuple[str, ...]:
        """The tables that the check reads, starting with the table being validated."""
        return (self.table,)

    @abstractmethod
    def offenders(self, read_table: TableReader) -> DataFrame:
        """Return the check's violations, using ``read_table`` to look up tables by name."""


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated independently for each row."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for failing rows, and false or null otherwise."""

    def offenders(self, read_table: TableReader) -> DataFrame:
        return read_table(self.table).filter(self.broken())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column has no nulls. Blank strings pass."""

    name = "not_null"

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column contains only the listed values."""

    name = "accepted_values"
    values: tuple[str, ...]

    def broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Rule(RowCheck):
    """Check that the SQL predicate ``holds`` is not false for any row matching ``scope``."""

    name = "rule"
    holds: str
    scope: str | None = None

    def broken(self) -> Column:
        return expr(self.scope or "true") & ~expr(self.holds)


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column has no duplicate values."""

    name = "unique"

    def repeated_values(self, df: DataFrame) -> DataFrame:
        """Return each duplicate value with its count in ``occurrences``."""
        values_df = df.select(self.column).dropna()
        counts_df = values_df.groupBy(self.column).agg(count("*").alias("occurrences"))
        return counts_df.filter(col("occurrences") > 1)

    def offenders(self, read_table: TableReader) -> DataFrame:
        return self.repeated_values(read_table(self.table))


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against the column of the same name in ``parent``."""

    name = "relationships"
    parent: str

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table, self.parent)

    def offenders(self, read_table: TableReader) -> DataFrame:
        child_df = read_table(self.table).filter(all_not_null(self.column))
        cast_key = col(self.column).try_cast(child_df.schema[self.column].dataType)
        parent_keys_df = read_table(self.parent).select(cast_key.alias(self.column))
        return skew_safe_join(
            child_df, parent_keys_df, self.column, "left_anti"
        ).select(*child_df.columns)
