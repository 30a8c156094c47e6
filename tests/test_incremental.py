"""Tests that incremental jobs match a full rebuild however their input is batched or replayed."""

from datetime import date

import pytest

from policybook.incremental import queries, transactions
from policybook.sources.tables import read_table
from policybook.sources.warehouse import Transaction, Warehouse
from tests.books import make_edge_case_book
from tests.support import (
    assert_matches_sql,
    make_records,
    collect_rows,
    sql_rows,
    write_file,
    write_source,
)


def test_interrupted_run_resumes_and_skips_committed_loads(
    spark, awkward, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    cutoffs = [date(2024, 6, 1)]
    merge_load = transactions.merge_load

    def fail_on_second_load(txn, *args):
        merge_load(txn, *args)
        if txn.progress:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(transactions, "merge_load", fail_on_second_load)
        queries.transactions_incremental_load(spark, awkward, warehouse.root, cutoffs)
    assert warehouse.version() == 1

    for _ in range(2):
        merged = queries.transactions_incremental_load(
            spark, awkward, warehouse.root, cutoffs
        )
        assert warehouse.version() == 2
    assert_matches_sql(merged, "transactions_incremental_load", awkward)
    null_key_count = len(
        sql_rows(awkward, "FROM raw_transactions WHERE transaction_id IS NULL")
    )
    assert (
        warehouse.read(transactions.UNKEYED_TRANSACTIONS_TABLE).count()
        == null_key_count
    )

    queries.transactions_incremental_load(spark, awkward, warehouse.root, cutoffs=[])
    assert (
        warehouse.read(transactions.UNKEYED_TRANSACTIONS_TABLE).count()
        == null_key_count
    )


def test_corrected_load_with_same_row_count_is_merged_again(spark, tmp_path):
    for status, day in (("Pending", "2025-11-01"), ("Completed", "2025-11-02")):
        records = make_records(
            "transaction_id transaction_status loaded_at", (1, status, day)
        )
        source = write_source(tmp_path / "source", raw_transactions=records)
        merged = queries.transactions_incremental_load(
            spark, source, str(tmp_path / "w"), []
        )
        assert collect_rows(merged, "transaction_status") == [(status,)]


def test_rerun_reads_only_new_change_log_rows(spark, tmp_path):
    def append_and_process_backlog(*update_ids: int) -> list[int] | None:
        rows = [
            (update_id, "2026-01-01", "upsert", update_id) for update_id in update_ids
        ]
        updates = make_records("update_id changed_at change_type claim_id", *rows)
        write_file(source, "claim_updates", updates, f"updates-{sum(update_ids)}")
        log = read_table(spark, source, "claim_updates")
        backlog = queries.CURRENT_CLAIMS.backlog(warehouse.snapshot(), log)
        queries.claims_upsert(spark, source, warehouse.root, batches=1)
        return backlog and sorted(row.update_id for row in backlog.updates.collect())

    source = write_source(tmp_path / "source")
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    assert append_and_process_backlog(1, 3) == [1, 3]
    assert append_and_process_backlog() is None
    assert append_and_process_backlog(5) == [5]
    assert append_and_process_backlog(2) == [1, 2, 3, 5]


@pytest.mark.parametrize("job", ["claims_upsert", "policy_summary_refresh"])
def test_corrected_change_log_with_same_ids_is_reapplied(spark, tmp_path, job):
    change = (1, "2026-01-01", "upsert", 7)
    columns = "update_id changed_at change_type policy_id"
    for amount in (None, "250"):
        source = write_source(
            tmp_path / "source",
            policy_updates=make_records(f"{columns} annual_premium", (*change, amount)),
            claim_updates=make_records(
                f"{columns} claim_id claim_amount", (*change, 1, amount)
            ),
        )
        assert_matches_sql(
            getattr(queries, job)(spark, source, str(tmp_path / "w")), job, source
        )


def test_conflicting_correction_is_rejected(spark, tmp_path):
    def upsert(*changes: tuple) -> None:
        rows = [(1, "upsert", *change) for change in changes]
        log = make_records(
            "update_id change_type changed_at claim_id claim_status", *rows
        )
        source = write_source(tmp_path / "source", claim_updates=log)
        queries.claims_upsert(spark, source, warehouse.root)

    warehouse = Warehouse(spark, str(tmp_path / "w"))
    original = ("2026-02-01", 1, "Open")
    upsert(original)
    version = warehouse.version()
    for changes in (
        [("2026-02-01", 2, "Open")],
        [("2026-01-01", 1, "Settled")],
        [original, ("2026-02-01", 1, "Settled")],
    ):
        with pytest.raises(ValueError, match="update 1 is stored"):
            upsert(*changes)
    assert warehouse.version() == version


def test_late_arriving_change_does_not_override_delete_or_newer_update(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        raw_claims=make_records(
            "claim_id claim_status", (1, "Open"), (1, "Open"), (2, "Open")
        ),
        claim_updates=make_records(
            "update_id changed_at change_type claim_id claim_status",
            (1, "2026-02-01", "delete", 1, None),
            (2, "2026-02-01", "upsert", 2, "Settled"),
            (3, "2026-02-01", "delete", 3, None),
            (4, "2026-01-01", "upsert", 1, "In Review"),
            (5, "2026-01-01", "upsert", 2, "In Review"),
            (6, "2026-03-01", "upsert", 3, "Open"),
        ),
    )
    for _ in range(2):
        claims = queries.claims_upsert(
            spark, source, str(tmp_path / "warehouse"), batches=2
        )
        assert sorted(collect_rows(claims, "claim_id", "claim_status")) == [
            (2, "Settled"),
            (3, "Open"),
        ]


def test_summary_refresh_is_atomic_and_applies_appended_changes(
    spark, tmp_path, monkeypatch
):
    book = make_edge_case_book(seed=8)
    logs = {name: book.pop(name) for name in ("policy_updates", "claim_updates")}
    source = write_source(
        tmp_path / "source", **book, **{n: log[:40] for n, log in logs.items()}
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    supersede = Transaction.supersede

    def fail_after_summary_write(txn, name, *args):
        supersede(txn, name, *args)
        if name == "fct_policy_summary":
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "supersede", fail_after_summary_write)
        queries.policy_summary_refresh(spark, source, warehouse.root)
    assert_matches_sql(
        warehouse.read("fct_policy_summary"), "fct_policy_summary", source
    )

    refreshed = queries.policy_summary_refresh(spark, source, warehouse.root)
    assert_matches_sql(refreshed, "policy_summary_refresh", source)
    for name, log in logs.items():
        write_file(source, name, log[40:80], "later")
    refreshed = queries.policy_summary_refresh(spark, source, warehouse.root)
    assert_matches_sql(refreshed, "policy_summary_refresh", source)
