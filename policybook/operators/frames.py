"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, row_number, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame from Python values, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=list(columns))
    )


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_by(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and sum each measure."""
    return df.groupBy(*keys).agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Generate one row per record. Values can be columns or Python literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns without letting downstream filters recompute them.

    Predicate pushdown moves a filter below a projection by inlining the expressions it references.
    Generator output is never inlined this way.
    """
    return df.select("*", explode_records([columns]))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark also applies the rank limit before the shuffle, so each task emits at most one row
    per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
