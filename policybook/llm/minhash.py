"""Shingling, MinHash signatures and LSH band selection for a target recall (Broder, 1997)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from policybook.llm.arrays import (
    iter_block_ranges,
    arrow_to_code_points,
    hash_windows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from policybook.llm.words import split_on_whitespace

SKETCH_WORDS = 2
# Maximum probability that the sketch filter rejects a pair exactly at the threshold.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-7
# Shingles per block, sized to stay in the CPU cache while every hash function is applied.
_CACHED_SHINGLES = 1 << 16
_COLUMN_BATCH_SIZE = 4096
_BIT_MIXER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class WordShingles:
    """Shingles of ``width`` words, split on ASCII whitespace. A shorter text is one shingle."""

    width: int = 5

    def units(self, texts: pa.Array, hashed: bool) -> tuple[np.ndarray, np.ndarray]:
        words = split_on_whitespace(texts)
        return words.hashes() if hashed else words.ids + 1, words.offsets


@dataclass(frozen=True)
class CharacterShingles:
    """Shingles of ``width`` characters from the trimmed text. A shorter text is one shingle."""

    width: int = 5

    def units(self, texts: pa.Array, hashed: bool) -> tuple[np.ndarray, np.ndarray]:
        code_points, offsets = arrow_to_code_points(pc.ascii_trim_whitespace(texts))
        return code_points + 1, offsets


@dataclass(frozen=True)
class Similarity:
    """Rule matching texts whose ``shingles`` have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold becomes a candidate with probability ``recall``, and more
    similar pairs with higher probability. ``max_hashes`` caps the signature length.
    """

    shingles: WordShingles | CharacterShingles = WordShingles()
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 144

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if self._bands_needed(1) > self.max_hashes:
            raise ValueError(
                f"a recall of {self.recall} needs more than {self.max_hashes} hashes"
            )

    @property
    def rows(self) -> int:
        """Hashes per band: the most that ``max_hashes`` allows, to minimise false positives."""
        band_sizes = range(1, self.max_hashes + 1)
        return max(
            rows
            for rows in band_sizes
            if rows * self._bands_needed(rows) <= self.max_hashes
        )

    @property
    def bands(self) -> int:
        return self._bands_needed(self.rows)

    @property
    def sketch_tolerance(self) -> int:
        """Hamming distance to allow between sketches so that ``recall`` is still met."""
        num_bits = min(self.rows * self.bands, 64 * SKETCH_WORDS)
        mismatch_prob = (1 - self.threshold) / 2
        lsh_miss_prob = (1 - self.threshold**self.rows) ** self.bands
        error_budget = min(1 - self.recall - lsh_miss_prob, _SKETCH_FALSE_NEGATIVE_RATE)
        for distance in range(num_bits, 0, -1):
            error_budget -= (
                math.comb(num_bits, distance)
                * mismatch_prob**distance
                * (1 - mismatch_prob) ** (num_bits - distance)
            )
            if error_budget < 0:
                return distance
        return 0

    def jaccard(self, texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        """Return the exact element-wise Jaccard similarity of two text arrays."""
        interleaved = np.arange(2 * len(texts)).reshape(2, -1).T.ravel()
        shingle_ids, text_ids = self._shingle_sets(
            pa.concat_arrays([texts, other_texts]).take(interleaved)
        )
        pair_ids = text_ids >> 1
        intersection = np.bincount(
            pair_ids[~run_start_mask(shingle_ids, pair_ids)], minlength=len(texts)
        )
        return intersection / (np.bincount(pair_ids) - intersection)

    def jaccard_matrix(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the exact Jaccard matrix between the texts at indices ``left`` and ``right``."""
        shingle_ids, text_ids = self._shingle_sets(texts)
        set_sizes = np.bincount(text_ids)
        is_run_start = run_start_mask(shingle_ids)
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        text_ids = text_ids[is_shared]
        col_ids = np.cumsum(is_run_start[is_shared]) - 1

        intersection = np.zeros((len(left), len(right)))
        for first_col in range(0, col_ids.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
            start, end = np.searchsorted(
                col_ids, [first_col, first_col + _COLUMN_BATCH_SIZE]
            )
            incidence = np.zeros(
                (len(texts), col_ids[end - 1] - first_col + 1), np.float32
            )
            incidence[text_ids[start:end], col_ids[start:end] - first_col] = 1
            intersection += incidence[left] @ incidence[right].T
        return intersection / np.maximum(
            set_sizes[left, None] + set_sizes[right] - intersection, 1
        )

    def band_hashes(self, texts: pa.Array) -> np.ndarray:
        """Return a 64-bit hash of each signature band, with one row per text."""
        return self.bands_of(self.signatures(texts))

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return MinHash signatures, with one row per hash function and one column per text."""
        rows, bands = self.rows, self.bands
        multipliers = np.random.default_rng(0).integers(
            2**32, size=rows * bands, dtype=np.uint32
        )
        units, offsets = self._padded_units(texts, hashed=True)
        signatures = np.empty((rows * bands, len(texts)), np.uint32)
        for start, end in iter_block_ranges(offsets, _CACHED_SHINGLES):
            block_units = units[offsets[start] : offsets[end]]
            shingle_hashes, text_starts = self._hash_shingles(
                block_units, offsets[start : end + 1] - offsets[start]
            )
            permuted = np.empty_like(shingle_hashes)
            for multiplier, min_hashes in zip(
                multipliers | 1, signatures[:, start:end]
            ):
                np.multiply(shingle_hashes, multiplier, out=permuted)
                np.minimum.reduceat(permuted, text_starts, out=min_hashes)
        return signatures

    def bands_of(self, signatures: np.ndarray) -> np.ndarray:
        """Compute ``band_hashes`` from precomputed signatures."""
        rows, bands = self.rows, self.bands
        hashes = np.repeat(
            np.arange(bands, dtype=np.uint64)[:, None], signatures.shape[1], axis=1
        )
        for min_hashes in signatures.reshape(rows, bands, -1):
            hashes = hash_windows((hashes + min_hashes).ravel(), 1).reshape(bands, -1)
        return hashes.T.view(np.int64)

    def sketches_of(self, signatures: np.ndarray) -> np.ndarray:
        """Pack one bit per leading MinHash value into rows of 64-bit words (Li and Koenig, 2010).

        For texts with Jaccard similarity ``j``, each bit differs with probability ``(1 - j) / 2``.
        """
        min_hashes = signatures[: 64 * SKETCH_WORDS]
        sketches = np.zeros((SKETCH_WORDS, signatures.shape[1]), np.uint64)
        for bit, row in enumerate(min_hashes):
            sketches[bit // 64] <<= 1
            sketches[bit // 64] |= row * _BIT_MIXER >> 31
        return sketches.view(np.int64)

    def _bands_needed(self, rows: int) -> int:
        band_match_prob = max(self.threshold**rows, 1e-12)
        if band_match_prob == 1:
            return 1
        return math.ceil(math.log1p(-self.recall) / math.log1p(-band_match_prob))

    def _padded_units(
        self, texts: pa.Array, hashed: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words or characters as non-zero integers, zero-padding to the shingle width."""
        units, offsets = self.shingles.units(texts, hashed)
        pad_lengths = np.maximum(self.shingles.width - np.diff(offsets), 0)
        if pad_lengths.any():
            units = np.insert(units, np.repeat(offsets[1:], pad_lengths), 0)
        return units, offsets + lengths_to_offsets(pad_lengths)

    def _hash_shingles(
        self, units: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a 32-bit hash of each shingle and the start offset of each text."""
        width = self.shingles.width
        hashes = (hash_windows(units, width) >> np.uint64(32)).astype(np.uint32)
        # Replace windows that cross a text boundary with their own text's first shingle.
        hashes[offsets[1:-1, None] - np.arange(1, width)] = hashes[offsets[:-2], None]
        return hashes, offsets[:-1]

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct ``(shingle_id, text_id)`` pairs. Ids are exact, not hashes."""
        (units, offsets), width = (
            self._padded_units(texts, hashed=False),
            self.shingles.width,
        )
        num_windows = len(units) - width + 1
        alphabet_size = int(units.max()) + 1
        text_ids = offsets_to_segment_ids(offsets)[:num_windows]
        digits = [
            (units[shift : shift + num_windows], alphabet_size)
            for shift in range(width)
        ]
        text_bits = len(texts).bit_length()

        codes = np.zeros(num_windows, np.int64)
        code_range = 1
        for digit, base in [*digits, (text_ids, 1 << text_bits)]:
            if code_range * base >= 2**63:
                unique_codes, codes = np.unique(codes, return_inverse=True)
                code_range = len(unique_codes)
            codes *= base
            codes += digit
            code_range *= base
        codes[offsets[1:-1, None] - np.arange(1, width)] = codes[offsets[:-2], None]
        codes.sort()
        codes = codes[run_start_mask(codes)]
        return codes >> text_bits, codes & ((1 << text_bits) - 1)
