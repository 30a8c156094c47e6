"""Readers for source tables, each a file or directory at ``<source_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.streaming import DataStreamReader

from policybook.functions.text import parse
from policybook.sources.files import Location
from policybook.sources.schemas import Feed, source_schema


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table by name, with its declared schema."""
    return spark.read.schema(source_schema(name)).parquet(
        f"{source_dir}/{name}.parquet"
    )


def read_csv_export(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed's CSV export as a typed raw table, failing fast on invalid data.

    Unlike deliveries, exports may contain multiline quoted fields, so each file is read by one
    task. Nothing is quarantined: a header mismatch, malformed record or unparseable value raises
    an error.
    """
    raw_df = spark.read.csv(
        path,
        schema=", ".join(f"{name} string" for name in feed.columns),
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )

    def parse_column(name: str, data_type: str) -> Column:
        parse_error = raise_error(concat(lit(f"cannot read {name} from "), name))
        value = coalesce(parse(col(name), data_type), parse_error)
        return when(col(name).isNotNull(), value).alias(name)

    return raw_df.select(
        [parse_column(name, data_type) for name, data_type in feed.columns.items()]
    )


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a streaming file source."""
    path = f"{source_dir}/{name}.parquet"
    if Location(spark, path).is_file():
        # The file source rejects a single file path but accepts a glob matching only that file.
        path = f"{source_dir}/{{{name}.parquet}}"
    return file_stream(spark, files_per_batch).schema(source_schema(name)).parquet(path)


def file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader that processes all new files regardless of modification time."""
    # By default Spark ignores files more than a week older than the newest, such as a backfill.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
