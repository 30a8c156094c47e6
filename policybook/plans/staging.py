"""The staging layer: each raw table with declared types and warehouse column names.

Staging does not clean values. It does not trim, normalize case or deduplicate, so that the quality
checks see what the source systems sent.
"""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct, to_json, when

from policybook.functions.logic import any_of, matching_condition_names
from policybook.functions.text import parse
from policybook.operators.frames import (
    with_pushdown_barrier,
    explode_records,
    union_all,
)
from policybook.sources.schemas import (
    CLAIMS,
    CUSTOMERS,
    FEEDS,
    POLICIES,
    TRANSACTIONS,
    Feed,
)
from policybook.sources.scratch import materialize, run_concurrently
from policybook.sources.tables import publish_view, read_table
from policybook.sources.warehouse import Warehouse


class Book:
    """The four staged tables, each resolved lazily on first access."""

    def __init__(self, spark: SparkSession, load_staged: Callable[[Feed], DataFrame]):
        self.spark = spark
        self._staged = cache(load_staged)

    @classmethod
    def from_source(cls, spark: SparkSession, path: str) -> "Book":
        """Stage the raw tables of a source directory, or of a warehouse loaded from CSV files."""
        return cls(spark, lambda feed: stage(read_raw(spark, path, feed), feed))

    @classmethod
    def from_staged(cls, tables: Mapping[Feed, DataFrame]) -> "Book":
        """Wrap DataFrames that already have the staging schema."""
        return cls(next(iter(tables.values())).sparkSession, tables.__getitem__)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._staged(feed)

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def policies(self) -> DataFrame:
        return self[POLICIES]

    @property
    def claims(self) -> DataFrame:
        return self[CLAIMS]

    @property
    def transactions(self) -> DataFrame:
        return self[TRANSACTIONS]

    def publish_views(self) -> dict[str, DataFrame]:
        """Publish the four ``stg_`` views and return them, read back by name."""
        return {
            feed.staging_view: publish_view(self[feed], feed.staging_view)
            for feed in FEEDS
        }


def read_raw(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed's raw table from the warehouse at ``path``, falling back to the source table."""
    snapshot = Warehouse(spark, path).snapshot()
    if feed.raw_table in snapshot:
        return snapshot.read(feed.raw_table)
    return read_table(spark, path, feed.raw_table)


def text_columns(raw_df: DataFrame, feed: Feed) -> list[str]:
    """Return the string columns of ``raw_df`` that the feed declares with a non-string type."""
    string_cols = [name for name, data_type in raw_df.dtypes if data_type == "string"]
    return [
        name for name in string_cols if feed.columns.get(name, "string") != "string"
    ]


def stage(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast and rename a raw table's columns, whether already typed or loaded as CSV strings.

    Records with unparseable values are dropped to avoid introducing nulls that the source never
    sent; ``unreadable_records`` lists them.
    """
    if text_columns(raw_df, feed):
        return readable_records(typed_records(raw_df, feed), feed)
    return raw_df.selectExpr(
        *[
            f"CAST({n} AS {feed.columns[n]}) AS {feed.staged_name(n)}"
            for n in feed.staged_columns
        ]
    )


def typed_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each CSV value once, keeping the raw row as JSON in ``record`` if any parse fails."""
    parse_cols = text_columns(raw_df, feed)
    parsed_df = with_pushdown_barrier(
        raw_df, {f"_parsed_{n}": parse(col(n), feed.columns[n]) for n in parse_cols}
    )
    parse_failures = {
        name: expr(f"{name} IS NOT NULL AND _parsed_{name} IS NULL")
        for name in parse_cols
    }
    is_malformed = any_of(parse_failures.values())
    values = {
        name: col(f"_parsed_{name}" if name in parse_cols else name)
        for name in feed.columns
    }
    return parsed_df.select(
        *[value.alias(feed.staged_name(name)) for name, value in values.items()],
        "file_id",
        "line_no",
        (~is_malformed).alias("is_readable"),
        when(is_malformed, matching_condition_names(parse_failures)).alias(
            "unreadable_columns"
        ),
        when(is_malformed, to_json(struct(*feed.columns))).alias("record"),
    )


def materialize_typed_records(
    spark: SparkSession, load_raw: Callable[[Feed], DataFrame]
) -> dict[Feed, DataFrame]:
    """Materialize each feed's ``typed_records`` for reuse by quarantine, marts and checks."""
    return run_concurrently(
        spark, lambda feed: materialize(typed_records(load_raw(feed), feed)), FEEDS
    )


def readable_records(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``typed_records`` that parsed successfully, with the staging schema."""
    return typed_df.filter("is_readable").select(
        *map(feed.staged_name, feed.staged_columns)
    )


def unreadable_records(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``typed_records`` that staging rejects, with the columns that failed to parse."""
    return typed_df.filter("NOT is_readable").select(
        lit(feed.name).alias("feed"),
        "file_id",
        "line_no",
        lit("unreadable_value").alias("reason"),
        "unreadable_columns",
        "record",
    )


def describe_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type, row count and non-null count, scanning each view once."""
    return union_all(
        view.agg(
            count("*").alias("_rows"), *[count(c).alias(c) for c in view.columns]
        ).select(
            explode_records(
                {
                    "view_name": name,
                    "column_name": column,
                    "data_type": data_type,
                    "row_count": col("_rows"),
                    "filled_count": col(column),
                }
                for column, data_type in view.dtypes
            )
        )
        for name, view in views.items()
    )
