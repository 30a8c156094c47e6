"""Vectorized tokenizers that split a batch of texts on whitespace or into runs of letters.

Both dictionary-encode their output, so per-word computations run only once per distinct word.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from policybook.llm.arrays import (
    to_arrow_binary,
    arrow_to_bytes,
    arrow_to_code_points,
    hash_strings,
    run_start_mask,
)

# Unicode scripts that have their own code. All other letters map to OTHER_SCRIPT.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil "
    "Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer "
    "Hiragana Katakana Han"
).split()
NO_LETTER, OTHER_SCRIPT = 0, len(SCRIPTS) + 1
SCRIPT_CODES = OTHER_SCRIPT + 1
_COMBINING_MARK = 255


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, flattened and dictionary-encoded.

    ``ids`` index into ``vocabulary``, ``offsets`` delimit the words of each text, and
    ``starts`` and ``ends`` give each word's span within its own text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.ids]

    def following(self) -> np.ndarray:
        """Return the number of words that follow each word in the same text."""
        return (
            np.repeat(self.offsets[1:], np.diff(self.offsets))
            - np.arange(len(self.ids))
            - 1
        )


def split_on_whitespace(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace into UTF-8 words, with positions in bytes."""
    data, offsets = arrow_to_bytes(texts)
    return _split_runs(data, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def split_into_letter_runs(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase single-script letter runs, as UTF-32 with character positions."""
    code_points, offsets = arrow_to_code_points(texts)
    scripts = script_table()[code_points]
    # A combining mark inherits the script of the preceding character in the same text.
    scripts[np.intersect1d(offsets, np.flatnonzero(scripts == _COMBINING_MARK))] = (
        NO_LETTER
    )
    marks = np.flatnonzero(scripts == _COMBINING_MARK)
    first_marks = np.where(run_start_mask(marks - np.arange(len(marks))), marks, 0)
    scripts[marks] = scripts[np.maximum.accumulate(first_marks) - 1]
    return _split_runs(_lower_case_table()[code_points], scripts, offsets)


@cache
def script_table() -> np.ndarray:
    """Return a code point lookup table that maps each letter to its 1-based script code."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = np.arange(len(table), dtype="<u4").tobytes()
    all_chars = all_chars.decode("utf-32-le", "surrogatepass")
    for letters in regex.finditer(r"\p{L}+", all_chars):
        table[letters.start() : letters.end()] = OTHER_SCRIPT
    script_pattern = regex.compile(
        "|".join(rf"(\p{{Script={name}}}+)" for name in SCRIPTS)
    )
    for letters in regex.finditer(r"\p{L}+", all_chars):
        for run in script_pattern.finditer(all_chars, *letters.span()):
            table[run.start() : run.end()] = run.lastindex
    for marks in regex.finditer(r"\p{M}+", all_chars):
        table[marks.start() : marks.end()] = _COMBINING_MARK
    return table


@cache
def _lower_case_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    letters = np.flatnonzero(script_table())
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table


def _split_runs(
    code_units: np.ndarray, char_classes: np.ndarray, offsets: np.ndarray
) -> WordBatch:
    """Split each text into maximal runs of code units with the same non-zero character class."""
    is_boundary = np.append(run_start_mask(char_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(char_classes[boundaries[:-1]])
    starts = boundaries[runs]
    ends = boundaries[runs + 1]
    encoded = pc.dictionary_encode(to_arrow_binary(code_units, boundaries).take(runs))
    word_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(word_offsets))
    return WordBatch(
        vocabulary=encoded.dictionary,
        ids=encoded.indices.to_numpy(),
        offsets=word_offsets,
        starts=starts - text_starts,
        ends=ends - text_starts,
    )
