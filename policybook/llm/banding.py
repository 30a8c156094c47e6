"""Find near-duplicate candidates with MinHash LSH banding.

Unrelated texts in the same language occasionally collide in a band, and the number of such pairs
grows quadratically with corpus size. Each band hash is therefore shuffled with its text's sketch,
so the task that finds a collision can drop false positives before any rows or texts are shuffled.

Bands are shuffled as packed arrays, in multiple passes for a large corpus.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from policybook.llm.arrays import (
    to_arrow_binary,
    arrow_to_bytes,
    offsets_to_segment_ids,
    run_start_mask,
)
from policybook.llm.collisions import pack_shards, estimate_num_shards, unpack_shard
from policybook.llm.minhash import SKETCH_WORDS, Similarity
from policybook.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    materialize_to_scratch,
    iter_text_slices,
)
from policybook.operators.frames import union_all
from policybook.sources.scratch import temporary_table

SKETCH_COLUMNS = [f"sketch_{word}" for word in range(SKETCH_WORDS)]
ENTRIES_PER_PASS = 1 << 22
MAX_PASSES = 4
# To avoid skew, a bucket with more texts than this in one slice is not sent to a single task.
# All of its texts are kept as candidates.
LARGE_BUCKET_THRESHOLD = 32

_ENTRY_COLUMNS = ["hash", "key", *SKETCH_COLUMNS]
_LARGE_BUCKET_FLAG = 1


def find_candidate_buckets(texts: DataFrame, rule: Similarity, count: int) -> DataFrame:
    """Return ``bucket``, ``key`` and ``SKETCH_COLUMNS`` for each bucket's candidate duplicates.

    ``texts`` has about ``count`` rows of ``key`` and ``text``. The result may have duplicate rows.
    """
    num_passes = min(
        math.ceil(count * rule.bands / ENTRIES_PER_PASS) or 1, MAX_PASSES, rule.bands
    )
    band_groups = {
        f"bands_{n}": np.arange(n, rule.bands, num_passes) for n in range(num_passes)
    }

    def compute_sketches_and_bands(batch: pa.RecordBatch) -> Columns:
        keys, unique_indices = np.unique(batch["key"].to_numpy(), return_index=True)
        signatures = rule.signatures(batch["text"].take(unique_indices))
        # The upper 32 bits are enough, since the sketch comparison filters out hash collisions.
        hashes = (rule.bands_of(signatures) >> 32).astype(np.int32)
        band_columns = {
            name: to_arrow_binary(
                hashes[:, band_ids].ravel(), np.arange(len(keys) + 1) * len(band_ids)
            )
            for name, band_ids in band_groups.items()
        }
        return {
            "key": keys,
            **dict(zip(SKETCH_COLUMNS, rule.sketches_of(signatures))),
            **band_columns,
        }

    fields = [
        *(f"{name} long" for name in _ENTRY_COLUMNS[1:]),
        *(f"{name} binary" for name in band_groups),
    ]
    candidate_dfs = []
    with temporary_table(
        map_texts(texts, compute_sketches_and_bands, ", ".join(fields))
    ) as table:
        for name, band_ids in band_groups.items():
            hashes_df = table.select("key", *SKETCH_COLUMNS, col(name).alias("hashes"))
            candidate_dfs.append(
                materialize_to_scratch(
                    _find_band_collisions(
                        hashes_df, band_ids, rule.sketch_tolerance, count
                    )
                )
            )
    return union_all(candidate_dfs)


def _find_band_collisions(
    hashes_df: DataFrame, band_ids: np.ndarray, tolerance: int, count: int
) -> DataFrame:
    num_shards = estimate_num_shards(hashes_df.sparkSession, count * len(band_ids))

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            hashes = (
                arrow_to_bytes(batch["hashes"])[0]
                .view(np.int32)
                .reshape(-1, len(band_ids))
            )
            hashes = (hashes.astype(np.int64) << 32 | band_ids << 1).ravel()
            order = np.argsort(hashes)
            row_indices = order // len(band_ids)
            entries = np.stack(
                [
                    hashes[order],
                    *(batch[n].to_numpy()[row_indices] for n in _ENTRY_COLUMNS[1:]),
                ]
            )
            start, size = _get_bucket_extents(entries[0])
            in_large_bucket = size > LARGE_BUCKET_THRESHOLD
            entries[0, in_large_bucket] |= _LARGE_BUCKET_FLAG
            # One entry is enough to flag a large bucket in its own shard. The rest can go to any shard.
            is_overflow = in_large_bucket & (start != np.arange(len(start)))
            yield pack_shards(
                entries.compress(~is_overflow, axis=1), _ENTRY_COLUMNS, num_shards
            )
            yield pack_shards(
                entries.compress(is_overflow, axis=1),
                _ENTRY_COLUMNS,
                num_shards,
                int(entries.sum()),
            )

    def find_shard_candidates(shard: pa.RecordBatch) -> Columns:
        hashes, *other_columns = _filter_candidate_entries(
            unpack_shard(shard, _ENTRY_COLUMNS), tolerance
        )
        return {
            "bucket": hashes & ~_LARGE_BUCKET_FLAG,
            **dict(zip(_ENTRY_COLUMNS[1:], other_columns)),
        }

    fields = ["shard int", *(f"{name} binary" for name in _ENTRY_COLUMNS)]
    schema = ", ".join(f"{name} long" for name in ("bucket", *_ENTRY_COLUMNS[1:]))
    return map_groups(
        map_partitions(hashes_df, shard_entries, ", ".join(fields)),
        ["shard"],
        find_shard_candidates,
        schema,
    )


def _filter_candidate_entries(entries: np.ndarray, tolerance: int) -> np.ndarray:
    """Keep entries whose bucket is flagged as large or contains another text with a similar sketch.

    Sketches are similar if their Hamming distance is at most ``tolerance``.
    """
    order = np.argsort(entries[0])
    hashes = entries[0, order]
    start, size = _get_bucket_extents(hashes)
    # Entries with the large-bucket flag sort last within their bucket.
    flags = hashes[start + size - 1] & _LARGE_BUCKET_FLAG
    has_collision = (size > 1) | (flags > 0)
    entries = entries.take(order[has_collision], axis=1)
    entries[0] |= flags[has_collision]
    entries = entries.take(np.lexsort(entries[1::-1]), axis=1)
    entries = entries.compress(run_start_mask(*entries[:2]), axis=1)

    (start, size), sketches = _get_bucket_extents(entries[0]), entries[2:]
    is_candidate = (entries[0] & _LARGE_BUCKET_FLAG) > 0
    pending, offset = np.arange(len(is_candidate)), 1
    while len(pending := pending[~is_candidate[pending] & (size[pending] > offset)]):
        neighbors = start[pending] + (pending - start[pending] + offset) % size[pending]
        differing_bits = sketches.take(pending, axis=1) ^ sketches.take(
            neighbors, axis=1
        )
        is_similar = (
            np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=0) <= tolerance
        )
        is_candidate[pending[is_similar]] = is_candidate[neighbors[is_similar]] = True
        offset += 1
    return entries.compress(is_candidate, axis=1)


def _get_bucket_extents(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and size of each hash's bucket. ``hashes`` must be sorted."""
    offsets = np.append(
        np.flatnonzero(run_start_mask(hashes & ~_LARGE_BUCKET_FLAG)), len(hashes)
    )
    bucket_ids = offsets_to_segment_ids(offsets)
    return offsets[bucket_ids], np.diff(offsets)[bucket_ids]
