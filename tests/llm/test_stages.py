"""Test that a staged pipeline resumes after an interruption and reruns when its input changes."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import create_map, lit

from policybook.llm.stages import Stages, run_stages, build_stage_report
from policybook.llm.tasks import materialize_to_scratch
from policybook.sources.warehouse import Warehouse
from tests.llm.corpora import make_corpus
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def source(spark, tmp_path) -> str:
    docs = make_corpus(spark, [(1, "one"), (2, None), (3, "three")])
    extra_columns = {"_metadata": lit("extra"), "tags": create_map(lit("a"), lit(1))}
    docs.withColumns(extra_columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(1).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/target")


def make_recording_stages(calls: list[str]) -> Stages:
    def drop_null_texts(spark, docs, source):
        calls.append("filled")
        return docs.dropna(subset="text")

    def select_ids(spark, docs, source):
        calls.append("ids")
        return docs.select("doc_id")

    return [("filled", drop_null_texts), ("ids", select_ids)]


def test_resume_reruns_only_interrupted_stage(source, warehouse):
    def interrupt(spark, docs, source):
        raise InterruptedError

    stages = make_recording_stages(calls := [])
    with pytest.raises(InterruptedError):
        run_stages([stages[0], ("ids", interrupt)], source, warehouse)
    for _ in range(2):
        assert_same_rows(run_stages(stages, source, warehouse), [(1,), (3,)])
    assert calls == ["filled", "ids"]
    assert collect_rows(build_stage_report(stages, source, warehouse)) == [
        (0, "documents", 3, 8),
        (1, "filled", 2, 8),
        (2, "ids", 2, None),
    ]


def test_changed_input_or_stages_invalidate_checkpoints(spark, source, warehouse):
    stages = make_recording_stages(calls := [])
    run_stages(stages, source, warehouse, ["labels"])
    spark.range(1).write.parquet(f"{source}/labels.parquet", mode="append")
    run_stages(stages, source, warehouse, ["labels"])
    assert calls == ["filled", "ids"] * 2
    assert run_stages(stages[1:], source, warehouse, ["labels"]).count() == 3


def test_scratch_tables_are_deleted_after_stage(source, warehouse):
    scratch_files = []

    def copy_to_scratch(spark, docs, source):
        scratch_df = materialize_to_scratch(docs)
        scratch_files.extend(scratch_df.inputFiles())
        return scratch_df

    assert run_stages([("copy", copy_to_scratch)], source, warehouse).count() == 3
    assert scratch_files and not any(
        Path(urlparse(uri).path).exists() for uri in scratch_files
    )
