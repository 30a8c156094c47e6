"""Remove long duplicate passages from a corpus.

Paragraphs of any length are matched by MinHash banding, verified by exact Jaccard similarity and
clustered into connected components, which also catches near-duplicates. Paragraph matching misses
passages that were embedded in other text or rewrapped, so a second pass looks for exact duplicate
word windows. To avoid shuffling a hash for every word, it only checks windows around duplicate
fingerprints selected by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    when,
)

from policybook.llm.arrays import (
    arrow_to_bytes,
    range_coverage_mask,
    hash_windows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from policybook.llm.collisions import find_shared_hashes
from policybook.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_documents,
    row_text,
    select_texts,
    join_document_results,
)
from policybook.llm.minhash import Similarity
from policybook.llm.similarity import cluster_by_similarity
from policybook.llm.tasks import to_arrow_list, materialize_to_scratch, make_text_udf
from policybook.llm.words import WordBatch, split_on_whitespace

_POSITION_COLUMNS = [*DOCUMENT_KEY, "word"]
_REMOVAL_RESULT_SCHEMA = (
    "struct<text: string, words: long, spans: array<struct<start: long, end: long>>, "
    "gone: array<boolean>>"
)


def deduplicate_passages(
    docs: DataFrame, min_words: int = 50, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, ``n_removed_words`` and ``removed_spans`` for each row.

    A paragraph (one line) of any length is a duplicate unless it is the first in its cluster of
    similar paragraphs. A window of ``min_words`` words is a duplicate if it occurs earlier in the
    corpus, ignoring whitespace. Earlier means in a document with a lower id, or earlier in the same
    document. Duplicates that overlap or are separated only by whitespace merge into a passage,
    which is removed if it has at least ``min_words`` words. ``removed_paragraphs`` maps each
    removed duplicate paragraph to the one that was kept. Spans are zero-based character offsets
    into the original text, from ``start`` (inclusive) to ``end`` (exclusive).

    Shorter texts and rows with a null text or id are unchanged. Rows with the same id and text are
    treated as one document and get the same result. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = select_keyed_documents(docs)
    duplicates = _find_duplicate_paragraphs(texts, similarity).join(
        _find_duplicate_windows(texts, min_words), DOCUMENT_KEY, "full"
    )
    joined = join_document_results(
        select_texts(docs), materialize_to_scratch(duplicates)
    )

    def remove_passages(
        texts: pa.Array, paragraphs: pa.Array, windows: pa.Array
    ) -> list[dict]:
        return _remove_duplicate_passages(texts, paragraphs, windows, min_words)

    has_duplicates = col("paragraphs").isNotNull() | col("windows").isNotNull()
    result = make_text_udf(docs.sparkSession, remove_passages, _REMOVAL_RESULT_SCHEMA)(
        when(has_duplicates, row_text()), "paragraphs.paragraph", "windows"
    )
    removed_paragraphs = F.filter(
        "paragraphs", lambda _, position: get("cut.gone", position)
    )
    return joined.withColumn("cut", result).select(
        "doc_id",
        when(has_duplicates, col("cut.text")).otherwise(row_text()).alias("text"),
        col("cut.words").alias("n_removed_words"),
        col("cut.spans").alias("removed_spans"),
        coalesce(removed_paragraphs, array()).alias("removed_paragraphs"),
    )


def _find_duplicate_paragraphs(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``paragraphs`` that are not first in their cluster, for each affected document."""
    paragraphs = texts.select(
        *DOCUMENT_KEY, posexplode_outer(split("text", "\n")).alias("paragraph", "text")
    ).filter(col("text").rlike(r"\S"))
    duplicate_entry = struct(
        "paragraph",
        col("first.doc_id").alias("kept_doc_id"),
        col("first.paragraph").alias("kept_paragraph"),
    )
    return (
        cluster_by_similarity(paragraphs, similarity)
        .filter(struct(*DOCUMENT_KEY, "paragraph") != col("first"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set(duplicate_entry)).alias("paragraphs"))
    )


def _find_duplicate_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the start word indices of ``windows`` that occur earlier, for each affected document.

    A window's fingerprint is the minimum hash of its seeds (shorter n-grams). Equal windows have
    equal fingerprints, and adjacent windows usually share one, which keeps the shuffle small.
    """
    seeds_per_window = (window_size + 1) // 2
    seed_size = window_size - seeds_per_window + 1

    def winnow(words: WordBatch) -> tuple[np.ndarray, ...]:
        """Return word hashes, seed hashes, window starts and each window's fingerprint position."""
        word_hashes = words.hashes()
        starts = np.flatnonzero(words.following() >= window_size - 1)
        seed_hashes = hash_windows(word_hashes, seed_size)
        if not len(starts):
            return word_hashes, seed_hashes, starts, starts
        min_offsets = sliding_window_view(seed_hashes, seeds_per_window).argmin(axis=1)
        return word_hashes, seed_hashes, starts, starts + min_offsets[starts]

    def compute_fingerprints(batch: pa.RecordBatch) -> Sequence[np.ndarray]:
        words = split_on_whitespace(batch["text"])
        _, seed_hashes, _, selected = winnow(words)
        return _build_hash_entries(
            batch, words, seed_hashes, selected[run_start_mask(selected)]
        )

    def hash_candidate_windows(batch: pa.RecordBatch) -> Sequence[np.ndarray]:
        words = split_on_whitespace(batch["text"])
        word_hashes, _, starts, selected = winnow(words)
        is_candidate = np.isin(
            selected, _to_global_positions(batch["seeds"], words), kind="table"
        )
        return _build_hash_entries(
            batch, words, hash_windows(word_hashes, window_size), starts[is_candidate]
        )

    def group_by_document(positions: DataFrame, output_col: str) -> DataFrame:
        word_indices = collect_set(col("word").cast("int")).alias(output_col)
        return positions.groupBy(
            "doc_id", col("variant").cast("int").alias("variant")
        ).agg(word_indices)

    # Upper bound: a word and its trailing space take at least two bytes.
    max_words = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // 2
    shared_seeds = find_shared_hashes(
        texts,
        compute_fingerprints,
        _POSITION_COLUMNS,
        2 * max_words // seeds_per_window,
    )
    shared_seeds = materialize_to_scratch(group_by_document(shared_seeds, "seeds"))
    max_windows = (
        shared_seeds.agg(F.sum(size("seeds"))).first()[0] or 0
    ) * seeds_per_window
    candidates = texts.join(shared_seeds, DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    positions = find_shared_hashes(
        candidates, hash_candidate_windows, _POSITION_COLUMNS, max_windows
    )
    return group_by_document(positions.filter("later"), "windows")


def _build_hash_entries(
    batch: pa.RecordBatch, words: WordBatch, hashes: np.ndarray, positions: np.ndarray
) -> Sequence[np.ndarray]:
    row_indices = np.searchsorted(words.offsets, positions, "right") - 1
    doc_keys = [batch[name].to_numpy()[row_indices] for name in DOCUMENT_KEY]
    return (
        hashes[positions].view(np.int64),
        *doc_keys,
        positions - words.offsets[row_indices],
    )


def _to_global_positions(indices: pa.ListArray, words: WordBatch) -> np.ndarray:
    """Convert per-text word indices to positions in the flattened batch."""
    return (
        indices.flatten().to_numpy()
        + words.offsets[indices.value_parent_indices().to_numpy()]
    )


def _remove_duplicate_passages(
    texts: pa.Array, paragraphs: pa.Array, windows: pa.Array, min_words: int
) -> list[dict]:
    """Remove duplicate passages from each text and flag the removed ``paragraphs`` in ``gone``."""
    words, (data, offsets) = split_on_whitespace(texts), arrow_to_bytes(texts)
    row_indices = offsets_to_segment_ids(words.offsets)
    starts = _to_global_positions(windows, words)

    # Number lines across the whole batch, with each text starting a new line.
    newlines = np.flatnonzero(data == ord("\n"))
    word_lines = (
        np.searchsorted(newlines, offsets[row_indices] + words.starts) + row_indices
    )
    first_line = np.searchsorted(newlines, offsets[:-1]) + np.arange(len(texts))
    duplicate_lines = (
        paragraphs.flatten().to_numpy() + first_line[paragraphs.value_parent_indices()]
    )
    is_duplicate = range_coverage_mask(
        starts, starts + min_words, len(row_indices)
    ) | np.isin(word_lines, duplicate_lines)

    run_offsets = np.flatnonzero(
        np.append(run_start_mask(row_indices, is_duplicate), True)
    )
    run_lengths = np.diff(run_offsets)
    is_removed = is_duplicate & np.repeat(run_lengths >= min_words, run_lengths)
    paragraph_offsets = lengths_to_offsets(
        paragraphs.value_lengths().fill_null(0).to_numpy()
    )
    flags_by_text = to_arrow_list(
        np.isin(duplicate_lines, word_lines[is_removed]), paragraph_offsets
    ).to_pylist()

    runs = np.column_stack([run_offsets[:-1], run_offsets[1:] - 1])[
        is_removed[run_offsets[:-1]]
    ]
    spans = np.column_stack([words.starts[runs[:, 0]], words.ends[runs[:, 1]]])
    spans_by_text = np.split(spans, np.searchsorted(runs[:, 0], words.offsets[1:-1]))
    removed_counts = np.bincount(row_indices[is_removed], minlength=len(texts)).tolist()
    originals = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return [
        {**_remove_spans(original, spans.tolist()), "words": count, "gone": flags}
        for original, spans, count, flags in zip(
            originals, spans_by_text, removed_counts, flags_by_text
        )
    ]


def _remove_spans(text: bytes, byte_spans: Sequence[Sequence[int]]) -> dict:
    """Return the text with the byte spans removed, and those spans as character offsets.

    Each span is extended over the whitespace on one side: the side with fewer line breaks or, at
    either end of the text, the side that would become leading or trailing whitespace.
    """
    kept_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for (start, end), (next_start, _) in zip(
        byte_spans, [*byte_spans[1:], (len(text), 0)]
    ):
        before = text[byte_offset:start]
        after = text[end:next_start]
        left_ws = before[len(before.rstrip()) :]
        right_ws = after[: len(after) - len(after.lstrip())]
        if before != left_ws and (
            after == right_ws or left_ws.count(b"\n") < right_ws.count(b"\n")
        ):
            start -= len(left_ws)
        else:
            end += len(right_ws)
        kept_parts.append(text[byte_offset:start].decode())
        char_start = char_offset + len(kept_parts[-1])
        char_offset = char_start + len(text[start:end].decode())
        byte_offset = end
        spans.append({"start": char_start, "end": char_offset})
    return {"text": "".join(kept_parts) + text[byte_offset:].decode(), "spans": spans}
