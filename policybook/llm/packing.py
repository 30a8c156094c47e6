"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Chunks are hash-partitioned into groups
of bounded size and each group is packed independently. This prevents skew from a large source or a
single huge document, and mixes unrelated documents in every sequence.
"""

import json
import math
import os
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from policybook.llm.arrays import (
    to_arrow_binary,
    arrow_to_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from policybook.llm.documents import select_texts
from policybook.llm.tasks import Columns, map_groups, map_texts
from policybook.llm.token_memo import TOKEN_DTYPE, TokenCache

SEQUENCE_LENGTH = 2048
CHUNKS_PER_GROUP = 8192


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split into chunks of ``capacity`` plus a remainder.

    ``tokenizer_json`` is the content of a ``tokenizers`` file. Special token strings in the input
    are treated as plain text. Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (encoded as little-endian uint32). A null or empty text yields only ``end_id``. Duplicate rows
    and rows with a null id are chunked normally, and other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        _Tokenizer(tokenizer_json)
    )

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = arrow_to_bytes(broadcast_tokenizer.value.encode(batch["text"]))
        token_ids = np.insert(
            data.view(TOKEN_DTYPE), offsets[1:] // TOKEN_DTYPE.itemsize, end_id
        )
        token_counts = np.diff(offsets) // TOKEN_DTYPE.itemsize + 1
        chunk_offsets = lengths_to_offsets(-(-token_counts // capacity))
        doc_indices = offsets_to_segment_ids(chunk_offsets)
        starts = (np.arange(len(doc_indices)) - chunk_offsets[doc_indices]) * capacity
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": to_arrow_binary(token_ids, lengths_to_offsets(lengths)),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_texts(select_texts(docs), chunk_batch, schema)


def estimate_num_groups(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    chunks_per_group: int = CHUNKS_PER_GROUP,
) -> int:
    """Estimate the number of packing groups, using byte length as an upper bound on token count."""
    max_chunks = floor(coalesce(octet_length("text"), lit(0)) / capacity) + 1
    return math.ceil((docs.agg(F.sum(max_chunks)).first()[0] or 1) / chunks_per_group)


def pack_chunks(
    chunks_df: DataFrame, groups: int, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, preserving other columns.

    Chunks are contiguous from offset 0. Chunks of equal length are placed in a pseudorandom order
    that depends only on the row contents and ``seed``, not on the input partitioning.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    row_hash = xxhash64(lit(seed), struct("*"))
    grouped_df = chunks_df.select(
        struct("*").alias("piece"),
        row_hash.alias("lot"),
        pmod(row_hash, lit(groups)).alias("group"),
    )

    def pack_group(group: pa.RecordBatch) -> Columns:
        lengths = group["piece"].field("length").to_numpy()
        order = np.lexsort((group["lot"].to_numpy(), -lengths))
        bins, offsets = first_fit(lengths[order].tolist(), capacity)
        sorted_chunks = group["piece"].take(order)
        return dict(zip(sorted_chunks.type.names, sorted_chunks.flatten())) | {
            "sequence_id": np.array(bins) * groups + group["group"][0].as_py(),
            "offset": offsets,
        }

    schema = f"{chunks_df.schema.toNullable().toDDL()}, sequence_id long, offset long"
    return map_groups(grouped_df, ["group"], pack_group, schema)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Chunk documents with ``tokenize_and_chunk``, then pack the chunks with ``pack_chunks``."""
    chunks_df = tokenize_and_chunk(docs, tokenizer_json, end_id, capacity)
    return pack_chunks(chunks_df, estimate_num_groups(docs, capacity), capacity)


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its token ``ids``, ``padding`` count and chunk offsets.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"),
        padding(F.sum("length"), capacity).alias("padding"),
    )
    pad_bytes = unhex(
        repeat(lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), "padding")
    )
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences_df.select(
        "sequence_id",
        concat(token_bytes, pad_bytes).alias("ids"),
        "padding",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
    )


def padding(length: Column, capacity: int = SEQUENCE_LENGTH) -> Column:
    """Return the number of padding tokens needed for a sequence of the given length."""
    return when(bit_count(length) == 1, 0).otherwise(capacity - length).cast("int")


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin it fits in, and return the bin indices and offsets.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its
    subtree, so finding and updating a bin takes logarithmic time.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens does not fit a sequence of {capacity}"
        )
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


class _Tokenizer:
    """Wrapper that lazily loads a ``tokenizers`` tokenizer on each worker."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        # Per-word caching is only valid if the default ByteLevel regex is the only preprocessing.
        self._word_by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config.get("normalizer")
            and all(token["special"] for token in config.get("added_tokens", []))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._word_by_word:
            return self._memo.encode(texts)
        return pa.array(
            self._encode_each(texts.fill_null("").to_pylist()), pa.large_binary()
        )

    def _encode_each(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._loaded.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]

    @cached_property
    def _memo(self) -> TokenCache:
        return TokenCache(self._encode_each)

    @cached_property
    def _loaded(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
