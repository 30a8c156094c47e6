"""Partition sizing that keeps sort and aggregation tasks small regardless of table size.

Spark sizes tasks by compressed bytes. A transaction takes about nine bytes in Parquet and over two
hundred in a sort, so a task of the default 128 MB would need gigabytes of memory.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES = 8 << 20
# Above this limit, tracking shuffle blocks costs more than letting larger tasks spill.
MAX_TASKS = 20_000

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_UNKNOWN_SIZE = 2**63 - 1

# Maps each session to its original settings and the input size of every active context.
_active_overrides: WeakKeyDictionary[SparkSession, tuple[dict[str, str], list[int]]] = (
    WeakKeyDictionary()
)
_lock = Lock()


@contextmanager
def small_tasks(spark: SparkSession, *results: DataFrame) -> Iterator[None]:
    """Temporarily limit scan and shuffle partitions to about ``TASK_BYTES``.

    The shuffle partition count is sized for the largest input among ``results``. Session settings
    that already give smaller partitions are kept. Contexts may nest or overlap across threads;
    the last to exit restores the original settings.
    """
    size = max(map(input_bytes, results), default=0)
    with _lock:
        if spark not in _active_overrides:
            _active_overrides[spark] = {
                key: spark.conf.get(key)
                for key in (*_PARTITION_SIZE_KEYS, _SHUFFLE_PARTITIONS_KEY)
            }, []
        original_settings, sizes = _active_overrides[spark]
        sizes.append(size)
        _apply_size_settings(spark, original_settings, sizes)
    try:
        yield
    finally:
        with _lock:
            sizes.remove(size)
            if not sizes:
                del _active_overrides[spark]
            _apply_size_settings(spark, original_settings, sizes)


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input of ``rows`` fits in one task, making ``small_tasks`` unnecessary."""
    return input_bytes(rows) <= TASK_BYTES


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the source tables of ``rows``, ignoring unknown sizes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def _apply_size_settings(
    spark: SparkSession, own: dict[str, str], sizes: list[int]
) -> None:
    settings = dict(own)
    if sizes:
        task_bytes = max(TASK_BYTES, max(sizes) // MAX_TASKS)
        settings = {
            key: min(_parse_bytes(own[key]), task_bytes) for key in _PARTITION_SIZE_KEYS
        }
        settings[_SHUFFLE_PARTITIONS_KEY] = max(
            int(own[_SHUFFLE_PARTITIONS_KEY]), math.ceil(max(sizes) / task_bytes)
        )
    for key, value in settings.items():
        spark.conf.set(key, str(value))


def _parse_bytes(setting: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
