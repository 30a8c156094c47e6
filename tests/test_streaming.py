"""Test that streaming jobs neither lose nor duplicate rows across restarts."""

import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from policybook.catalog import JOBS
from policybook.sources.files import Location
from policybook.sources.schemas import CUSTOMERS
from policybook.sources.scratch import materialize, run_concurrently
from policybook.sources.tables import stream_table
from policybook.sources.warehouse import Warehouse
from policybook.streaming import claims, ingest, queries
from policybook.streaming.runner import TriggerConfig, run_stream
from tests.support import (
    assert_matches_sql,
    make_records,
    collect_rows,
    write_file,
    write_source,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def failures(*days: str) -> list[dict]:
    return make_records(
        "policy_id transaction_date transaction_type transaction_status transaction_amount",
        *[(1, day, "Premium Payment", "Failed", 10) for day in days],
    )


@pytest.mark.parametrize(
    ("job", "published"),
    [*[(job, True) for job in STREAMING_JOBS], ("stream_daily_premium", False)],
)
def test_stream_recovers_from_interruption_in_first_batch(
    spark, awkward, tmp_path, monkeypatch, job, published
):
    original_create_text = Location.create_text

    def interrupt_commit(location, text):
        if published:
            original_create_text(location, text)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "create_text", interrupt_commit)
        JOBS[job](spark, awkward, str(tmp_path), TriggerConfig(files_per_batch=1))
    assert Warehouse(spark, str(tmp_path)).version() == int(published)
    assert_matches_sql(JOBS[job](spark, awkward, str(tmp_path)), job, awkward)


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(spark, tmp_path):
    source = write_source(tmp_path / "source", raw_transactions=failures("2025-01-01"))
    queries.stream_daily_premium(spark, source, str(tmp_path / "original"))
    restored_dir = tmp_path / "restored"
    shutil.copytree(
        tmp_path / "original", restored_dir, ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(StreamingQueryException, match="LostCheckpointError"):
        queries.stream_daily_premium(spark, source, str(restored_dir))


def test_stream_deletes_scratch_tables_after_each_batch(spark, awkward, tmp_path):
    scratch_files = []

    def process_batch(changes, batch_df):
        assert not any(Location(spark, file).exists() for file in scratch_files)
        for scratch_df in run_concurrently(
            spark, lambda _: materialize(batch_df), range(2)
        ).values():
            scratch_files.extend(scratch_df.inputFiles())

    stream = stream_table(spark, awkward, "raw_claims", files_per_batch=1)
    run_stream(Warehouse(spark, str(tmp_path)), "scratching", stream, process_batch)
    assert len(scratch_files) == 4
    assert not any(Location(spark, file).exists() for file in scratch_files)


def test_late_arriving_failed_payment_merges_two_episodes(spark, tmp_path):
    days = ["2025-01-01", "2025-01-02", "2025-01-30", "2025-01-31"]
    source = write_source(tmp_path / "source", raw_transactions=failures(*days))
    target = str(tmp_path / "warehouse")
    assert queries.stream_failed_payment_episodes(spark, source, target).count() == 2

    write_file(source, "raw_transactions", failures("2025-01-16"), "late")
    episodes = queries.stream_failed_payment_episodes(spark, source, target)
    assert collect_rows(episodes, "failed_payments", "failed_amount") == [(5, 50)]


def test_restored_file_with_old_modification_time_is_ingested(spark, tmp_path):
    source = write_source(tmp_path / "source", raw_transactions=failures("2025-01-01"))
    target = str(tmp_path / "warehouse")
    queries.stream_transaction_facts(spark, source, target)

    write_file(source, "raw_transactions", failures("2020-01-01"), "restored")
    os.utime(f"{source}/raw_transactions.parquet/restored.parquet", (10**9, 10**9))
    assert queries.stream_transaction_facts(spark, source, target).count() == 2


def test_csv_files_are_ingested_incrementally_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "customers"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir.mkdir()
    assert queries.stream_extract_ingest(
        spark, str(landing_dir), warehouse.root
    ).isEmpty()
    # Synthetic records: one valid, one with missing fields and one with an unparseable age.
    for file_num in (1, 2):
        lines = [CUSTOMERS.header, f"{file_num},A,WA,30,", "5", "6,B,WA,?,"]
        (landing_dir / f"{file_num}.csv").write_text("\n".join(lines))
        report = queries.stream_extract_ingest(spark, str(landing_dir), warehouse.root)
        assert collect_rows(report) == [
            ("customers", file_num, 0, file_num, file_num, file_num, 0)
        ]
    customers = warehouse.read(ingest.typed_table_name(CUSTOMERS))
    assert sorted(collect_rows(customers, "customer_id")) == [(1,), (2,)]


def test_invalid_updates_are_quarantined_with_all_failure_reasons(spark, tmp_path):
    invalid_updates = make_records(
        "update_id changed_at change_type claim_id policy_id claim_amount",
        (1, "2026-01-01", "upsert", 1, 404, -5),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    source = write_source(tmp_path / "source", claim_updates=invalid_updates * 2)
    queries.stream_quality_alerts(spark, source, warehouse.root)
    reasons = collect_rows(warehouse.read(claims.BAD_UPDATES), "reasons")
    assert reasons == [(["missing_values", "unknown_policies", "broken_rules"],)]
