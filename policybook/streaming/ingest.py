"""Ingest CSV files into one typed table per feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from policybook.functions.money import MONEY_TYPE, sum_or_zero
from policybook.operators.frames import union_all
from policybook.operators.skew import materialize_unless_small
from policybook.plans.extract import FILES, REJECTED_LINES, UNREADABLE_RECORDS, Delivery
from policybook.plans.staging import (
    materialize_typed_records,
    readable_records,
    unreadable_records,
)
from policybook.sources.deliveries import number_lines
from policybook.sources.schemas import FEEDS, Feed
from policybook.sources.warehouse import Snapshot, Transaction

INGESTED_FILES = f"ingest_{FILES}"
INGEST_REJECTED_LINES = f"ingest_{REJECTED_LINES}"
INGEST_UNREADABLE_RECORDS = f"ingest_{UNREADABLE_RECORDS}"


def typed_table_name(feed: Feed) -> str:
    """Return the name of the target table for a feed's successfully parsed records."""
    return f"ingested_{feed.name}"


def ingest_files(changes: Transaction, batch: DataFrame) -> None:
    """Append the records from a batch of complete files, quarantining malformed ones."""
    # Filters are not pushed down to a batch's files, so materialize a large one before splitting it.
    delivery = Delivery(
        materialize_unless_small(batch)
        if "line_no" in batch.columns
        else number_lines(batch)
    )
    typed_by_feed = materialize_typed_records(changes.spark, delivery.raw_table)
    unreadable_df = union_all(
        unreadable_records(df, feed) for feed, df in typed_by_feed.items()
    )
    changes.append(
        {
            **{
                typed_table_name(feed): readable_records(df, feed)
                for feed, df in typed_by_feed.items()
            },
            INGESTED_FILES: delivery.files,
            INGEST_REJECTED_LINES: delivery.rejected_lines(),
            INGEST_UNREADABLE_RECORDS: unreadable_df,
        }
    )


def ingest_report(snapshot: Snapshot) -> DataFrame:
    """Return each feed's cumulative file and record counts by outcome, and its staged amount."""
    file_outcome = when(col("accepted"), "accepted_files").otherwise("refused_files")
    outcomes = [
        snapshot.read(INGESTED_FILES).select("feed", file_outcome.alias("outcome")),
        snapshot.read(INGEST_REJECTED_LINES).selectExpr(
            "feed", "'rejected_rows' AS outcome"
        ),
        snapshot.read(INGEST_UNREADABLE_RECORDS).selectExpr(
            "feed", "'unreadable_rows' AS outcome"
        ),
    ]
    for feed in FEEDS:
        amount = col(feed.staged_name(feed.amount)) if feed.amount else lit(None)
        outcomes.append(
            snapshot.read(typed_table_name(feed)).select(
                lit(feed.name).alias("feed"),
                lit("staged_rows").alias("outcome"),
                amount.cast(MONEY_TYPE).alias("amount"),
            )
        )
    outcome_names = (
        "accepted_files",
        "refused_files",
        "rejected_rows",
        "unreadable_rows",
        "staged_rows",
    )
    return (
        union_all(outcomes)
        .groupBy("feed")
        .agg(
            *[count_if(col("outcome") == name).alias(name) for name in outcome_names],
            sum_or_zero("amount").alias("staged_amount"),
        )
    )
