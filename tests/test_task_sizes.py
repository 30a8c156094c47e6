"""Test that large sorts and aggregations run in many small tasks regardless of session config."""

import random
from collections.abc import Callable
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from policybook.catalog import JOBS
from policybook.operators import sizing
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    new_session,
    make_records,
    write_source,
)

TRANSACTION_COUNT = 24_000


@pytest.fixture
def coarse(spark, monkeypatch) -> SparkSession:
    """Return a session that would process ``book`` in one task, far above the target task size."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 24 << 10)
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
    }
    return new_session(spark, NO_BROADCAST_CONF | settings)


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    ids = random.Random(0).sample(range(2**62), TRANSACTION_COUNT)
    return write_source(
        tmp_path_factory.mktemp("book"),
        files=12,
        raw_policies=make_records(
            "policy_id customer_id", *[(n, n) for n in range(900)]
        ),
        raw_transactions=make_records(
            "transaction_id policy_id", *[(n, n % 900) for n in ids]
        ),
    )


def max_rows_per_task(df: DataFrame) -> int:
    return max(pq.read_metadata(file).num_rows for file in df.inputFiles())


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_fact_table_is_sorted_in_small_tasks(coarse, book, broadcast_limit):
    coarse.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    facts = JOBS["fct_transactions"](coarse, book)
    assert max_rows_per_task(facts) < TRANSACTION_COUNT / 4
    assert_matches_sql(facts, "fct_transactions", book)


def test_overlapping_contexts_keep_finer_partitioning_and_restore_config(coarse, book):
    coarse.conf.set("spark.sql.files.maxPartitionBytes", "1KB")
    first_context = sizing.small_tasks(coarse)
    first_context.__enter__()
    transactions_df = coarse.read.parquet(f"{book}/raw_transactions.parquet")
    with pytest.raises(InterruptedError), sizing.small_tasks(coarse, transactions_df):
        first_context.__exit__(None, None, None)
        assert int(coarse.conf.get("spark.sql.shuffle.partitions")) > 8
        assert coarse.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        raise InterruptedError
    assert coarse.conf.get("spark.sql.shuffle.partitions") == "1"
    assert coarse.conf.get("spark.sql.files.maxPartitionBytes") == "1KB"


def count_tasks_by_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    job_group_id = uuid4().hex
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    return [tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs]


def test_quality_checks_aggregate_in_small_tasks(coarse, book):
    def run_quality_checks() -> None:
        assert_matches_sql(
            JOBS["quality_mart_layer"](coarse, book), "quality_mart_layer", book
        )

    assert sorted(count_tasks_by_stage(coarse, run_quality_checks))[-2] >= 12


def test_certification_runs_in_small_tasks(coarse, book, tmp_path):
    totals = JOBS["certified_book_publish"](coarse, book, str(tmp_path))
    quarantined_df = coarse.read.parquet(f"{tmp_path}/quarantined_transactions/*")
    assert quarantined_df.count() == TRANSACTION_COUNT
    assert max_rows_per_task(quarantined_df) < TRANSACTION_COUNT / 4
    assert_matches_sql(totals, "certified_book_publish", book)


def test_large_batch_is_deduplicated_and_sorted_in_small_tasks(coarse, book):
    original_max_bytes = coarse.conf.get("spark.sql.files.maxPartitionBytes")
    facts = JOBS["stream_transaction_facts"](coarse, book)
    assert max_rows_per_task(facts) < TRANSACTION_COUNT / 4
    assert_matches_sql(facts, "stream_transaction_facts", book)
    assert coarse.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
