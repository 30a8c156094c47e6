"""Cache token ids so that each distinct word is tokenized only once.

A byte-level BPE tokenizer first splits a text by ``SPLIT_PATTERN`` and encodes each match
independently. A text can therefore be split at any guaranteed match boundary, the fragments encoded
separately, and their ids cached. Token ids are stored as little-endian unsigned 32-bit integers in
a binary column.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from policybook.llm.arrays import to_arrow_binary, arrow_to_bytes

# The pre-tokenization pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_DTYPE = np.dtype("<u4")

MEMO_BYTES = 96 << 20
# Conservative per-entry overhead, covering offsets and the copies made while the cache grows.
_BYTES_PER_ENTRY = 130
_FRAGMENT_BATCH_SIZE = 4096

_BLANK, _OTHER_SPACE, _ALPHANUMERIC, _PUNCTUATION, _NON_ASCII, _UNSURE = range(6)
_BYTE_KINDS = np.full(256, _UNSURE, np.uint8)
_BYTE_KINDS[0x09:0x0E] = _OTHER_SPACE
_BYTE_KINDS[0x20] = _BLANK
_BYTE_KINDS[0x21:0x7F] = [
    _ALPHANUMERIC if chr(byte).isalnum() else _PUNCTUATION for byte in range(0x21, 0x7F)
]
# UTF-8 lead bytes, except C2 and E1 to E3, which can begin a whitespace character.
_BYTE_KINDS[0xC3:0xE1] = _BYTE_KINDS[0xE4:0xF5] = _NON_ASCII


class TokenCache:
    """Encodes texts, calling ``encode_fragments`` only for fragments that are not yet cached.

    When the estimated cache size exceeds ``MEMO_BYTES``, the newest entries are evicted until it
    fits in half that. Frequent words appear early, so the newest entries tend to be the rarer ones.
    Entries are stored in two Arrow arrays, which use far less memory than one object per fragment.
    """

    def __init__(self, encode_fragments: Callable[[Sequence[str]], Sequence[bytes]]):
        self._encode_fragments = encode_fragments
        self._fragments = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, treating nulls as empty strings."""
        self._make_room()
        data, offsets = arrow_to_bytes(texts)
        split_points = find_safe_split_points(data, offsets)
        fragments = pc.dictionary_encode(to_arrow_binary(data, split_points))
        all_ids, id_offsets = arrow_to_bytes(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        return to_arrow_binary(
            all_ids, id_offsets[np.searchsorted(split_points, offsets)]
        )

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._fragments, unique_fragments)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            np.array(input_indices.is_valid())
        )
        misses = unique_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(len(misses))

        ids = [self._ids]
        for start in range(0, len(misses), _FRAGMENT_BATCH_SIZE):
            batch = misses.slice(start, _FRAGMENT_BATCH_SIZE).to_numpy(
                zero_copy_only=False
            )
            encoded = self._encode_fragments([fragment.decode() for fragment in batch])
            ids.append(pa.array(encoded, pa.large_binary()))
        self._fragments, self._ids = pa.concat_arrays(
            [self._fragments, misses]
        ), pa.concat_arrays(ids)
        return self._ids.take(cache_indices)

    def _make_room(self) -> None:
        cumulative_bytes = np.arange(len(self._ids) + 1) * _BYTES_PER_ENTRY
        for column in (self._fragments, self._ids):
            cumulative_bytes += arrow_to_bytes(column)[1]
        if cumulative_bytes[-1] > MEMO_BYTES:
            num_retained = (
                np.searchsorted(cumulative_bytes, MEMO_BYTES // 2, "right") - 1
            )
            self._fragments, self._ids = (
                self._fragments[:num_retained],
                self._ids[:num_retained],
            )


def find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where UTF-8 texts can be split without changing ``SPLIT_PATTERN`` matches."""
    byte_kinds = _BYTE_KINDS[data]
    current_kind = byte_kinds[:-1]
    next_kind = byte_kinds[1:].copy()
    text_ends = offsets[(offsets > 0) & (offsets < len(data))] - 1
    next_kind[text_ends] = _UNSURE

    # The last whitespace character before a word starts a match. Only a plain space is part of the
    # same match as that word.
    is_last_space = (
        (current_kind <= _OTHER_SPACE)
        & (next_kind > _OTHER_SPACE)
        & (next_kind != _UNSURE)
    )
    is_word_end = (
        (current_kind == _ALPHANUMERIC)
        & (next_kind != _ALPHANUMERIC)
        & (next_kind < _NON_ASCII)
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[: len(current_kind)] = is_last_space
    is_split_point[1 : len(current_kind) + 1] |= is_word_end | (
        is_last_space & (current_kind == _OTHER_SPACE)
    )
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
