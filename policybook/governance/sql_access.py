"""Expose a persisted warehouse to Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from policybook.operators.frames import explode_records, union_all
from policybook.plans.marts import MART_COLUMNS
from policybook.plans.staging import stage
from policybook.quality.suite import layer_of
from policybook.sources.schemas import FEEDS, RAW_TABLES
from policybook.sources.warehouse import Warehouse


def register_tables(spark: SparkSession, root: str) -> list[str]:
    """Register the four raw tables, four staging views and six marts, and return their names.

    The temp views are pinned to the current snapshot and ignore later commits. No rows are read.
    """
    snapshot = Warehouse(spark, root).snapshot()
    if missing := [
        name for name in (*RAW_TABLES, *MART_COLUMNS) if not snapshot.is_current(name)
    ]:
        raise LookupError(f"{root} has no current {', '.join(missing)}; build it first")
    tables = {name: snapshot.read(name) for name in RAW_TABLES}
    tables |= {feed.staging_view: stage(tables[feed.raw_table], feed) for feed in FEEDS}
    tables |= {name: snapshot.read(name) for name in MART_COLUMNS}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def describe_tables(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return each column's type, comment, row count and non-null count, in one scan per table."""

    def describe_table(name: str) -> DataFrame:
        schema = spark.table(name).schema
        count_exprs = ", ".join(
            f"count({column}) AS {column}" for column in schema.names
        )
        return spark.sql(f"SELECT count(*) AS _rows, {count_exprs} FROM {name}").select(
            explode_records(
                {
                    "layer": layer_of(name),
                    "table_name": name,
                    "column_name": field.name,
                    "data_type": field.dataType.simpleString(),
                    "description": lit(field.metadata.get("comment")).cast("string"),
                    "row_count": col("_rows"),
                    "filled_count": col(field.name),
                }
                for field in schema
            )
        )

    return union_all(map(describe_table, table_names))
