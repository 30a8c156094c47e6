"""Run NumPy and Arrow code inside Spark tasks with bounded memory and disk usage."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from policybook.llm.arrays import iter_block_ranges, lengths_to_offsets
from policybook.sources.files import Location
from policybook.sources.scratch import materialize, shared_folder

Columns = Mapping[str, object]

SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to array or list."""
    _distribute_package(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        release_memory()

    return df.mapInArrow(run, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of ``df`` that hold a few megabytes of text each.

    Texts are never split: an oversized text gets its own slice.
    """
    return map_partitions(
        df, lambda batches: map(func, iter_text_slices(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must bound the group size."""
    _distribute_package(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def run(group: pa.Table) -> pa.Table:
        batch = pa.record_batch(
            [c.combine_chunks() for c in group.columns], group.column_names
        )
        result = _to_record_batch(func(batch), arrow_schema)
        release_memory()
        return pa.Table.from_batches([result])

    return df.groupBy(*keys).applyInArrow(run, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over text and other columns that slices its input like ``map_texts``."""
    _distribute_package(spark)
    schema = _arrow_schema(f"result {return_type}")

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), list(map(str, range(len(columns)))))
        results = [func(*chunk.columns) for chunk in iter_text_slices([batch])]
        release_memory()
        return pa.concat_arrays(
            [_to_record_batch({"result": result}, schema)[0] for result in results]
        )

    return arrow_udf(run, return_type)


def iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``SLICE_BYTES`` of string data, or one oversized row.

    Malformed UTF-8, which Spark does not reject, is replaced with U+FFFD.
    """
    for batch in batches:
        row_sizes = np.full(len(batch), _ROW_OVERHEAD_BYTES)
        for index, field in enumerate(batch.schema):
            if field.type in (pa.string(), pa.large_string()):
                row_sizes += pc.binary_length(batch[index]).fill_null(0).to_numpy()
                batch = batch.set_column(index, field, _sanitize_utf8(batch[index]))
        for start, end in iter_block_ranges(lengths_to_offsets(row_sizes), SLICE_BYTES):
            yield batch.slice(start, end - start)


def to_arrow_list(values: object, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def release_memory() -> None:
    """Release freed memory to the operating system.

    Spark reuses its Python workers, whose allocators would otherwise retain the peak memory of
    earlier steps on top of what the current step needs.
    """
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(ctypes.c_size_t(0))


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a shared scratch table and delete the shuffle files used to compute it."""
    with freeing_shuffle_files(df.sparkSession):
        return materialize(df)


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Make each query in the block delete its shuffle files on completion.

    Spark otherwise keeps them until garbage collection, so a multi-step job would need enough disk
    space for all of its shuffles combined.
    """
    conf = spark.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _sanitize_utf8(strings: pa.Array) -> pa.Array:
    try:
        strings.validate(full=True)
    except pa.ArrowInvalid:
        values = strings.cast(pa.large_binary()).to_pylist()
        sanitized = [
            None if value is None else value.decode(errors="replace")
            for value in values
        ]
        return pa.array(sanitized, strings.type)
    return strings


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: object, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_array(columns[f.name], f.type) for f in schema], schema=schema
    )


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_python_sources(files(package), package):
            archive.writestr(name, source)
    folder = Location(spark, shared_folder(spark)).create_temporary_subfolder("code")
    zip_location = Location(
        spark, f"{folder}/{package}-{folder.rpartition('-')[2]}.zip"
    )
    zip_location.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.uri)
    _contexts_with_package.add(spark.sparkContext)


def _iter_python_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_python_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
