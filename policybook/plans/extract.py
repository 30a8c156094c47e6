"""Ingest delivered CSV files into raw tables.

A file is accepted when it belongs to a known feed and its first line exactly matches that feed's
header. Every subsequent non-empty line is a record. Well-formed records from accepted files are
loaded as strings; all others are quarantined with a rejection reason, so none is silently dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from policybook.functions.logic import (
    any_of,
    all_not_null,
    first_matching_condition_name,
)
from policybook.functions.money import or_zero
from policybook.functions.text import field_text, is_valid_csv_record, split_csv_record
from policybook.operators.frames import with_pushdown_barrier, union_all
from policybook.operators.joins import skew_safe_join
from policybook.operators.skew import materialize_unless_small
from policybook.plans.staging import unreadable_records
from policybook.sources.deliveries import list_delivered_files, read_delivery
from policybook.sources.schemas import FEEDS, Feed
from policybook.sources.scratch import materialize
from policybook.sources.warehouse import Snapshot, Transaction

FILES = "extract_files"
REJECTED_LINES = "rejected_lines"
UNREADABLE_RECORDS = "unreadable_records"

_FILE_KEY = ["feed", "file_id"]


class UnreadableValueError(ValueError):
    """Raised when a strict load finds a value that cannot be parsed as its column's type."""


class Delivery:
    """A batch of CSV lines, each validated once and materialized as a record or a rejected line.

    ``file_listing`` lists the delivered files, so that empty files are also rejected.
    """

    def __init__(self, lines: DataFrame, file_listing: DataFrame | None = None):
        is_header = (col("line_no") == 1) & any_of(
            _in_feed(feed) & (col("line_text") == feed.header) for feed in FEEDS
        )
        header_flags = lines.select(*_FILE_KEY, is_header.alias("accepted"))
        if file_listing is not None:
            header_flags = header_flags.unionByName(
                file_listing.withColumn("accepted", lit(False))
            )
        self.files = materialize_unless_small(
            header_flags.groupBy(*_FILE_KEY).agg(F.max("accepted").alias("accepted"))
        )

        # Few files are rejected, so joining against them rarely requires shuffling the lines.
        rejected_files = materialize_unless_small(self.files.filter(~col("accepted")))
        records = lines.filter((col("line_no") != 1) & (col("line_text") != ""))
        reason = first_matching_condition_name(
            {
                "unknown_feed": ~col("feed").isin([feed.name for feed in FEEDS]),
                "wrong_header": ~col("accepted"),
                "malformed_record": ~any_of(_is_well_formed(feed) for feed in FEEDS),
            }
        )
        classified_df = with_pushdown_barrier(
            skew_safe_join(records, rejected_files, _FILE_KEY), {"reason": reason}
        )
        destination = when(all_not_null("reason"), REJECTED_LINES).otherwise(
            col("feed")
        )
        self._judged = materialize(
            classified_df.withColumn("destination", destination), "destination"
        )

    def raw_table(self, feed: Feed) -> DataFrame:
        """Return the feed's accepted records as string columns, with file id and line number."""
        accepted_df = self._judged.filter(col("destination") == feed.name)
        fields = col("fields")
        return with_pushdown_barrier(
            accepted_df, {"fields": split_csv_record(col("line_text"))}
        ).select(
            *[
                field_text(get(fields, i)).alias(name)
                for i, name in enumerate(feed.columns)
            ],
            "file_id",
            "line_no",
        )

    def rejected_lines(self) -> DataFrame:
        """Return the rejected records with their file, line number and rejection reason."""
        rejected_df = self._judged.filter(col("destination") == REJECTED_LINES)
        return rejected_df.select(*_FILE_KEY, "line_no", "reason", "line_text")


def load_feeds(txn: Transaction, input_dir: str, feeds: Sequence[Feed] = FEEDS) -> None:
    """Overwrite the raw tables and log entries of ``feeds``, leaving other feeds unchanged."""
    lines = read_delivery(txn.spark, input_dir)
    file_listing = list_delivered_files(txn.spark, input_dir)
    if set(feeds) != set(FEEDS):
        feed_filter = any_of(map(_in_feed, feeds))
        lines = lines.filter(feed_filter)
        file_listing = file_listing and file_listing.filter(feed_filter)
    delivery = Delivery(lines, file_listing)
    logs = {FILES: delivery.files, REJECTED_LINES: delivery.rejected_lines()}
    txn.replace(
        {feed.raw_table: delivery.raw_table(feed) for feed in feeds}
        | {
            name: _merge_with_other_feeds(txn, name, df, feeds)
            for name, df in logs.items()
        }
    )


def quarantine_unreadable(
    txn: Transaction, typed_dfs: Mapping[Feed, DataFrame], strict: bool
) -> None:
    """Quarantine typed records with unparseable values. If ``strict``, raise on any instead."""
    unreadable_df = union_all(
        unreadable_records(df, feed) for feed, df in typed_dfs.items()
    )
    if strict and (bad_record := unreadable_df.first()):
        raise UnreadableValueError(
            f"{bad_record.feed} file {bad_record.file_id}, line {bad_record.line_no}: "
            f"cannot read {', '.join(bad_record.unreadable_columns)}"
        )
    merged_df = _merge_with_other_feeds(
        txn, UNREADABLE_RECORDS, unreadable_df, list(typed_dfs)
    )
    txn.replace({UNREADABLE_RECORDS: merged_df})


def load_report(snapshot: Snapshot) -> DataFrame:
    """Return each file's acceptance status and its loaded row, rejected row and null field counts."""
    loaded_dfs = [
        snapshot.read(feed.raw_table).select(
            lit(feed.name).alias("feed"),
            "file_id",
            lit(1).alias("loaded_rows"),
            sum(col(name).isNull().cast("int") for name in feed.columns).alias(
                "null_fields"
            ),
        )
        for feed in FEEDS
    ]
    rejected_df = snapshot.read(REJECTED_LINES).select(
        *_FILE_KEY, lit(1).alias("rejected_rows")
    )
    count_cols = ("loaded_rows", "rejected_rows", "null_fields")
    return (
        union_all([snapshot.read(FILES), rejected_df, *loaded_dfs])
        .groupBy(*_FILE_KEY)
        .agg(
            F.max("accepted").alias("accepted"),
            *[or_zero(F.sum(c)).alias(c) for c in count_cols],
        )
    )


def _merge_with_other_feeds(
    snapshot: Snapshot, table_name: str, df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    if table_name not in snapshot or set(feeds) == set(FEEDS):
        return df
    return (
        snapshot.read(table_name).filter(~any_of(map(_in_feed, feeds))).unionByName(df)
    )


def _in_feed(feed: Feed) -> Column:
    return col("feed") == feed.name


def _is_well_formed(feed: Feed) -> Column:
    return _in_feed(feed) & is_valid_csv_record(col("line_text"), len(feed.columns))
