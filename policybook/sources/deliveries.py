"""Read CSV deliveries as a table of lines: ``feed``, ``file_id``, ``line_no``, ``line_text``.

Files are read as text rather than CSV so that headers can be validated and malformed records
reported by line number without failing the load. A delivery archived as the ``extract_lines``
table already has these columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    regexp_substr,
    substring_index,
    when,
)

from policybook.operators.frames import constant_table
from policybook.operators.joins import skew_safe_join
from policybook.operators.skew import materialize_unless_small
from policybook.sources.files import Location
from policybook.sources.schemas import FEEDS
from policybook.sources.scratch import materialize
from policybook.sources.tables import file_stream, read_table, stream_table

_ARCHIVE_TABLE = "extract_lines"


def read_delivery(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Read the delivery in ``delivery_dir`` as one row per line.

    Reads the ``extract_lines`` table if it exists. Otherwise reads all files recursively,
    regardless of extension, skipping names that start with ``_`` or ``.``. The feed is inferred
    from the parent directory (``claims/part-0.csv``), falling back to the file name
    (``raw_claims_2024.csv``). The file path is used as the ``file_id``.
    """
    if _is_archived(spark, delivery_dir):
        return read_table(spark, delivery_dir, _ARCHIVE_TABLE)
    return number_lines(
        _with_file_metadata(spark.read.text(delivery_dir, recursiveFileLookup=True))
    )


def list_delivered_files(spark: SparkSession, delivery_dir: str) -> DataFrame | None:
    """Return the ``file_id`` and ``feed`` of each file Spark lists, including empty files."""
    if _is_archived(spark, delivery_dir):
        return None
    paths = [
        (path,)
        for path in spark.read.text(delivery_dir, recursiveFileLookup=True).inputFiles()
    ]
    if not paths:
        return None
    return constant_table(spark, paths, ["path"]).select(*_file_and_feed(col("path")))


def stream_delivery(
    spark: SparkSession, delivery_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a delivery's lines without splitting a file across micro-batches.

    Callers must apply ``number_lines`` to CSV batches. ``files_per_batch`` only limits CSV files.
    For an archive, each batch reads all available data, because the lines of one CSV file may span
    several Parquet files.
    """
    if _is_archived(spark, delivery_dir):
        return stream_table(spark, delivery_dir, _ARCHIVE_TABLE)
    return _with_file_metadata(
        file_stream(spark, files_per_batch).text(delivery_dir, recursiveFileLookup=True)
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign each line its 1-based line number within its source file.

    Large files are read in splits by multiple tasks. A line's number is its position within its
    split plus the line count of the file's preceding splits.
    """
    # Materialize so that both consumers below see the same nondeterministic IDs.
    indexed_lines = materialize(
        lines.withColumn("serial", monotonically_increasing_id())
    )
    split_window = Window.partitionBy("file_id").orderBy("split_start")
    preceding_lines = F.sum("lines").over(split_window) - col("lines")
    offsets = (
        indexed_lines.groupBy("file_id", "split_start")
        .agg(F.min("serial").alias("first"), count("*").alias("lines"))
        .select(
            "file_id",
            "split_start",
            (preceding_lines - col("first") + 1).alias("offset"),
        )
    )
    return skew_safe_join(
        indexed_lines, materialize_unless_small(offsets), ["file_id", "split_start"]
    ).select(
        "file_id", "feed", (col("serial") + col("offset")).alias("line_no"), "line_text"
    )


def _is_archived(spark: SparkSession, delivery_dir: str) -> bool:
    return Location(spark, f"{delivery_dir}/{_ARCHIVE_TABLE}.parquet").exists()


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        *_file_and_feed(col("_metadata.file_path")),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _file_and_feed(path: Column) -> list[Column]:
    # Normalize URIs without a host, which Spark formats with either one or three slashes.
    file_id = regexp_replace(path, r"^(\w+):///", "$1:/")
    return [file_id.alias("file_id"), _feed_from_path(path).alias("feed")]


def _feed_from_path(path: Column) -> Column:
    feed_names = [feed.name for feed in FEEDS]
    file_name = substring_index(path, "/", -1)
    dir_name = substring_index(substring_index(path, "/", -2), "/", 1)
    file_name_match = regexp_substr(lower(file_name), lit("|".join(feed_names)))
    return coalesce(when(~dir_name.isin(feed_names), file_name_match), dir_name)
