"""Detection of hashes shared by multiple owners, where hashes far outnumber input rows.

Nearly all band and window hashes occur once. They are shuffled as packed arrays, one per input
slice and shard, rather than as rows. Each slice first resolves its collisions locally and sends
only one owner per hash to that hash's shard, so even a hot hash present in a third of the corpus
does not cause skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from policybook.llm.arrays import to_arrow_binary, arrow_to_bytes, run_start_mask
from policybook.llm.tasks import Columns, map_groups, map_partitions, iter_text_slices
from policybook.operators.skew import shuffle_partitions

ENTRIES_PER_SHARD = 1 << 20


def find_shared_hashes(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    owner_columns: Sequence[str],
    expected_entries: int,
) -> DataFrame:
    """Return the entries whose ``hash`` is shared with another owner.

    ``df`` must have a ``text`` column. ``extract_entries`` maps a slice of it to integer arrays:
    the hashes followed by the ``owner_columns``. ``expected_entries`` determines the shard count.
    The result may contain duplicates. An entry appears with ``later`` set to true if and only if
    an owner that sorts before it has the same hash.

    ``df`` must come from a scan or a sort, so that a retried task produces the same slices.
    """
    columns = ["hash", *owner_columns]
    num_shards = estimate_num_shards(df.sparkSession, expected_entries)

    def partition_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            entries, is_first, is_shared = _sort_and_deduplicate(
                np.stack(extract_entries(batch), dtype=np.int64)
            )
            yield pack_shards(entries[:, is_first], columns, num_shards)
            # These are known to collide, so it does not matter which shard emits them.
            yield pack_shards(
                entries[:, is_shared], columns, num_shards, int(entries.sum())
            )

    def find_shard_collisions(shard: pa.RecordBatch) -> Columns:
        entries, is_first, is_shared = _sort_and_deduplicate(
            unpack_shard(shard, columns)
        )
        return dict(zip(columns, entries[:, is_shared])) | {
            "later": ~is_first[is_shared]
        }

    packed_df = map_partitions(
        df,
        partition_entries,
        ", ".join(["shard int", *(f"{n} binary" for n in columns)]),
    )
    schema = ", ".join([*(f"{name} long" for name in columns), "later boolean"])
    return map_groups(packed_df, ["shard"], find_shard_collisions, schema)


def estimate_num_shards(spark: SparkSession, num_entries: int) -> int:
    """Return a shard count that keeps shards small, with at least one per shuffle partition."""
    return max(math.ceil(num_entries / ENTRIES_PER_SHARD), shuffle_partitions(spark))


def pack_shards(
    entries: np.ndarray, columns: Sequence[str], num_shards: int, shard_offset: int = 0
) -> Columns:
    """Pack entries into one row of arrays per non-empty ``shard``. They must be sorted by hash."""
    shard_ids = ((entries[0] >> 32) + 2**31) * num_shards >> 32
    starts = np.flatnonzero(run_start_mask(shard_ids))
    offsets = np.append(starts, len(shard_ids))
    arrays = {
        name: to_arrow_binary(values.copy(), offsets)
        for name, values in zip(columns, entries)
    }
    return {
        "shard": (shard_ids[starts] + shard_offset % num_shards) % num_shards,
        **arrays,
    }


def unpack_shard(shard: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Unpack a shard's rows, as produced by ``pack_shards``, into one array of entries."""
    return np.stack([arrow_to_bytes(shard[name])[0].view(np.int64) for name in columns])


def _sort_and_deduplicate(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct entries, a first-entry-per-hash mask and a shared-hash mask."""
    entries = entries.take(np.argsort(entries[0]), axis=1)
    tie_idx = np.flatnonzero(_non_singleton_mask(run_start_mask(entries[0])))
    entries[:, tie_idx] = entries[:, tie_idx[np.lexsort(entries[::-1, tie_idx])]]
    entries = entries.compress(run_start_mask(*entries), axis=1)
    is_first = run_start_mask(entries[0])
    return entries, is_first, _non_singleton_mask(is_first)


def _non_singleton_mask(is_first: np.ndarray) -> np.ndarray:
    return ~(is_first & np.roll(is_first, -1))
