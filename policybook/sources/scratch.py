"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from policybook.sources.files import Location, NewFolder

Key = TypeVar("Key")
Result = TypeVar("Result")

_scope: ContextVar[NewFolder | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A single-machine session may leave it unset and gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return _local_temp_dir().name
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage like a checkpoint and gives Spark accurate size statistics, so
    downstream joins can broadcast the result if it is small.
    """
    spark = rows.sparkSession
    if scope_dir := _scope.get():
        scratch_dir = NewFolder(scope_dir, "scratch").uri
    else:
        scratch_dir = Location(spark, shared_folder(spark)).create_temporary_subfolder(
            "scratch"
        )
    return _write_and_read_back(rows, scratch_dir, partition_by)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a scratch table that is deleted when the context exits."""
    spark = rows.sparkSession
    scratch_dir = NewFolder(Location(spark, shared_folder(spark)), "scratch")
    try:
        yield _write_and_read_back(rows, scratch_dir.uri)
    finally:
        scratch_dir.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context when it exits, not at application exit."""
    scope_dir = NewFolder(Location(spark, shared_folder(spark)), "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def run_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run a Spark action per key concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def _write_and_read_back(
    rows: DataFrame, scratch_dir: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="policybook-", ignore_cleanup_errors=True)
