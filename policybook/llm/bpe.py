"""Byte-level BPE encoding by backtracking over an Aho-Corasick automaton, and decoding.

Classic BPE repeatedly merges the best-ranked pair. The same tokens can be found left to right,
because a sequence is the BPE encoding of its bytes if and only if each adjacent pair is the
encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
encoder tries the longest token first, backtracks when none is compatible, and never retries a
failed candidate, so it runs in time linear in the length of the text.
"""

import base64
import struct
from collections.abc import Mapping, Sequence
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from policybook.llm.arrays import to_arrow_binary, arrow_to_bytes
from policybook.llm.documents import select_texts
from policybook.llm.tasks import Columns, map_partitions, map_texts
from policybook.llm.token_memo import SPLIT_PATTERN, TOKEN_DTYPE, TokenCache

PAIR_CACHE_SIZE = 1 << 18
_SINGLE_BYTE = -1


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse ``.tiktoken`` content into token ranks. A rank is both a token's id and merge order."""
    fields = content.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and token ``ids`` packed as little-endian uint32.

    There are no special tokens and no truncation. A null or empty text produces no tokens.
    Duplicate rows and null ``doc_id`` values are preserved, and other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": vocabulary.value.memo.encode(batch["text"]),
        }

    return map_texts(select_texts(docs), encode_batch, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    The result is binary because a token boundary can fall inside a multi-byte character. Null
    ``ids`` decode to empty bytes; an out-of-vocabulary id raises an error.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        text = vocabulary.value.decode(batch["ids"])
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": text}

    return map_partitions(
        encoded.select(col("doc_id").cast("long"), "ids"),
        lambda batches: map(decode_batch, batches),
        "doc_id long, ids binary, decoded binary",
    )


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Encode and then decode each row, using one Python worker per task instead of two."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids = vocabulary.value.memo.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "decoded": vocabulary.value.decode(ids),
        }

    return map_texts(
        select_texts(docs), round_trip_batch, "doc_id long, ids binary, decoded binary"
    )


class Vocabulary:
    """Token ranks and the lookup tables that each worker lazily builds from them.

    Bytes are stored as Latin-1 strings, one character each, because the automaton matches strings.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }

    @cached_property
    def memo(self) -> TokenCache:
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        encoder = BacktrackingEncoder(self._ranks)

        def encode_fragment(fragment: str) -> bytes:
            pieces = (
                piece.encode().decode("latin-1") for piece in pretokenize(fragment)
            )
            ids = [
                self._ranks[token]
                for piece in pieces
                for token in encoder.tokens(piece)
            ]
            return struct.pack(f"<{len(ids)}I", *ids)

        return TokenCache(lambda fragments: list(map(encode_fragment, fragments)))

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = arrow_to_bytes(ids)
        if (offsets % TOKEN_DTYPE.itemsize).any():
            raise ValueError("token ids must be whole 32-bit integers")
        tokens = self._bytes_by_id.take(data.view(TOKEN_DTYPE))
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        text, token_offsets = arrow_to_bytes(tokens)
        return to_arrow_binary(text, token_offsets[offsets // TOKEN_DTYPE.itemsize])

    @cached_property
    def _bytes_by_id(self) -> pa.Array:
        by_id = {rank: token.encode("latin-1") for token, rank in self._ranks.items()}
        return pa.array(map(by_id.get, range(max(by_id) + 1)), pa.large_binary())


class BacktrackingEncoder:
    """Splits a Latin-1 string into the same tokens as rank-ordered BPE merging."""

    def __init__(self, ranks: Mapping[str, int]):
        self._ranks = ranks
        # Maps each token reachable by merging to (merge rank, left part, right part).
        self._origins = {
            token: (_SINGLE_BYTE, "", "") for token in ranks if len(token) == 1
        }
        self._merges: dict[tuple[str, str], int] = {}
        for token in sorted(ranks, key=ranks.get):
            self._learn_merge(token)

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._origins:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def tokens(self, piece: str) -> Sequence[str]:
        if piece in self._ranks:
            return [piece]
        # Matches are ordered by end index, so each position's list ends with its longest token.
        candidate_lengths: list[list[int]] = [[] for _ in piece]
        for end_idx, length in self._automaton.iter(piece):
            candidate_lengths[end_idx + 1 - length].append(length)

        # Only one sequence of compatible tokens leads to any position, so a token that failed
        # there never needs to be retried.
        tokens, position = [], 0
        while position < len(piece):
            if not candidate_lengths[position]:
                position -= len(tokens.pop())
                continue
            token = piece[position : position + candidate_lengths[position].pop()]
            if not tokens or self._compatible(tokens[-1], token):
                tokens.append(token)
                position += len(token)
        return tokens

    def _learn_merge(self, token: str) -> None:
        for split_idx in range(1, len(token)):
            left, right = token[:split_idx], token[split_idx:]
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._origins[token] = (self._ranks[token], left, right)
                self._merges[left, right] = self._ranks[token]
                return

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether encoding ``left + right`` yields exactly these two tokens.

        Their merges are undone in reverse order. The tokens are incompatible if, at any step, the
        parts adjacent to the boundary could have merged across it first.
        """
        rank_limit = np.inf
        while self._merges.get((left, right), np.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank == right_rank == _SINGLE_BYTE:
                return True
            # When ranks are equal, the leftmost merge is applied first.
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            else:
                right, rank_limit = right_prefix, right_rank + 1
        return False
