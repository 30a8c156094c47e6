"""Tests for atomic table writes in the warehouse."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from policybook.cli import main
from policybook.sources.scratch import materialize, shared_folder
from policybook.sources.warehouse import Warehouse
from tests.support import assert_same_rows, physical_plan, collect_rows


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "a folder with spaces"))


def test_failed_write_rolls_back_all_tables(spark, warehouse):
    warehouse.publish("a", spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(PySparkException), warehouse.transaction() as txn:
        txn.replace({"a": spark.range(50), "b": failing_df})
    assert warehouse.snapshot().table_names() == ["a"]
    assert warehouse.read("a").count() == 3


def test_transaction_changes_are_isolated_until_commit(spark, warehouse):
    warehouse.publish("a", spark.range(3))
    with warehouse.transaction() as txn:
        txn.append({"a": spark.range(2)})
        assert (txn.read("a").count(), warehouse.read("a").count()) == (5, 3)
    assert warehouse.read("a").count() == 5
    assert warehouse.snapshot(version=1).read("a").count() == 3


def test_new_warehouse_instance_reads_latest_version(spark, warehouse):
    for version in range(1, 12):
        with warehouse.transaction() as txn:
            txn.progress["job"] = version
        assert Warehouse(spark, warehouse.root).snapshot().progress == {"job": version}


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as txn:
        txn.replace({"a": spark.range(1)})
        Warehouse(spark, warehouse.root).publish("a", spark.range(2))
    assert warehouse.read("a").count() == 2


def test_upsert_does_not_rewrite_existing_files(spark, warehouse):
    initial_df = spark.range(0, 40, 1, 4).selectExpr(
        "nullif(id, 1) AS id", "'old' AS state"
    )
    initial_files = set(warehouse.publish("a", initial_df).inputFiles())
    updates_df = spark.sql("SELECT explode(array(0L, NULL, 99L)) AS id, 'new' AS state")
    with warehouse.transaction() as txn:
        txn.upsert("a", updates_df, ["id"])
    assert_same_rows(
        warehouse.read("a"),
        collect_rows(updates_df) + [(n, "old") for n in range(2, 40)],
    )
    assert initial_files <= set(warehouse.read("a").inputFiles())


def test_upsert_of_scattered_keys_has_low_write_amplification(spark, warehouse):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(f).num_rows
            for f in Path(warehouse.root).rglob("*.parquet")
        )

    warehouse.publish(
        "a", spark.range(0, 32_000, 1, 32).selectExpr("id", "0 AS revision")
    )
    for revision in (1, 2):
        batch_df = spark.range(0, 32_000, 100).selectExpr(
            "id", f"{revision} AS revision"
        )
        with warehouse.transaction() as txn:
            txn.upsert("a", batch_df, ["id"])
        assert count_rows_on_disk() == 32_000 + revision * 2 * 320
    assert (
        ".parquet"
        not in max(Path(warehouse.root, "_versions").glob("*.json")).read_text()
    )

    expected = [(0, 31_680), (2, 320)]
    assert_same_rows(warehouse.read("a").groupBy("revision").count(), expected)
    warehouse.compact()
    assert_same_rows(warehouse.read("a").groupBy("revision").count(), expected)
    assert "Join" not in physical_plan(warehouse.read("a"))


def corrupt_data_pages(file: Path) -> None:
    """Corrupt a Parquet file's data pages, leaving its footer statistics intact."""
    column_chunk_size = (
        pq.read_metadata(file).row_group(0).column(0).total_compressed_size
    )
    with file.open("r+b") as handle:
        handle.write(b"PAR1" + b"\xff" * column_chunk_size)
    file.with_name(f".{file.name}.crc").unlink()


def test_merge_skips_files_outside_key_ranges(large, tmp_path):
    warehouse = Warehouse(large, str(tmp_path))
    warehouse.publish(
        "a", large.range(0, 32_000, 1, 32).selectExpr("nullif(id, 7) AS id")
    )
    for index, file in enumerate(sorted(tmp_path.rglob("*.parquet"))):
        if index not in (0, 20, 31):
            corrupt_data_pages(file)

    def assert_matched_rows(matched_df):
        assert_same_rows(matched_df, [(None,), (5,), (20_500,), (31_999,)])
        return matched_df

    keys_df = large.sql("SELECT explode(array(NULL, 5L, 20500L, 31999L, 32000L)) AS id")
    with warehouse.transaction() as txn:
        txn.merge("a", keys_df, assert_matched_rows)


@pytest.mark.parametrize(
    "ids", [[], [None], [3], [None, 2**63 - 1], [-(2**63), 3, 2**63 - 1]]
)
def test_range_pruning_keeps_all_matching_ids(large, tmp_path, ids):
    def make_ids_df(values):
        return large.createDataFrame(pa.table({"id": pa.array(values, pa.int64())}))

    warehouse = Warehouse(large, str(tmp_path))
    warehouse.publish("a", make_ids_df([None, -(2**63), 2, 3, 2**63 - 2, 2**63 - 1]))
    assert_same_rows(warehouse.snapshot().matching("a", make_ids_df(ids)), zip(ids))


def test_upsert_does_not_read_existing_rows(spark, warehouse):
    warehouse.publish("a", spark.range(0, 100, 1, 1))
    corrupt_data_pages(next(Path(warehouse.root).rglob("*.parquet")))
    with warehouse.transaction() as txn:
        txn.upsert("a", spark.range(90, 110), ["id"])
    assert warehouse.snapshot().piece_count("a") == 2


def test_table_becomes_stale_when_upstream_changes(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace({"derived": spark.range(1)}, built_from=["input"])
    assert warehouse.snapshot().is_current("derived")
    warehouse.publish("input", spark.range(1))
    assert not warehouse.snapshot().is_current("derived")


def test_forget_history_deletes_only_directories_from_current_run(spark, warehouse):
    previous_run_df = Warehouse(spark, warehouse.root).publish("a", spark.range(1))
    warehouse.publish("a", spark.range(2))
    warehouse.publish("a", spark.range(3))
    assert len(warehouse.forget_history()) == 1
    assert len(list(Path(warehouse.root, "a").iterdir())) == 2
    assert (previous_run_df.count(), warehouse.read("a").count()) == (1, 3)
    with pytest.raises(LookupError, match="forgotten"):
        warehouse.snapshot(version=1)


def test_merge_can_delete_all_rows(spark, warehouse):
    warehouse.publish("a", spark.range(5))
    with warehouse.transaction() as txn:
        txn.merge("a", spark.range(9), lambda matched_df: matched_df.limit(0))
    assert warehouse.read("a").isEmpty()


def test_compaction_rewrites_only_fragmented_tables(spark, warehouse):
    unfragmented_files = warehouse.publish("whole", spark.range(3)).inputFiles()
    for start in range(0, 30, 10):
        with warehouse.transaction() as txn:
            txn.append({"pieces": spark.range(start, start + 10)})
    assert main(["compact", "--target", warehouse.root]) == 0
    assert warehouse.snapshot().piece_count("pieces") == 1
    assert_same_rows(warehouse.read("pieces"), collect_rows(spark.range(30)))
    assert warehouse.read("whole").inputFiles() == unfragmented_files


def test_rejects_schema_mismatch_and_unknown_table(spark, warehouse):
    warehouse.publish("a", spark.range(1))
    with pytest.raises(ValueError), warehouse.transaction() as txn:
        txn.append({"a": spark.range(1).selectExpr("string(id) AS id")})
    with pytest.raises(LookupError):
        warehouse.read("b")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_folder(spark) in file for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
