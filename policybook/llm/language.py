"""Language identification for multilingual texts.

Each word's script limits the candidates to the languages that use that script. A character n-gram
naive Bayes model scores the word for each candidate. Viterbi decoding with a language-switch
penalty then assigns the most likely language to every word, segmenting the text into spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, get, lit, pmod, xxhash64

from policybook.llm.arrays import (
    arrow_to_bytes,
    hash_windows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from policybook.llm.documents import text_column, select_texts
from policybook.llm.tasks import (
    Columns,
    to_arrow_list,
    map_partitions,
    map_texts,
    iter_text_slices,
)
from policybook.llm.words import SCRIPT_CODES, script_table, split_into_letter_runs

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
NGRAM_BUCKETS = 1 << 16
MAX_LANGUAGES = 256
# Minimum fraction of a language's words in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.01
_EXCLUDED_SCORE = -1e6


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages, most frequent first, and two lookup tables with a column per language."""

    languages: list[str]
    ngram_log_probabilities: np.ndarray
    written_in_script: np.ndarray

    def score_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language word scores and a mask of the words whose script is known.

        The best candidate scores 0. A word with no candidates scores 0 for every language.
        """
        scripts, ngrams = _extract_word_features(vocabulary)
        scores = np.zeros((len(vocabulary), len(self.languages)))
        for word_ids, buckets in ngrams:
            for lang_id, log_probs in enumerate(self.ngram_log_probabilities.T):
                scores[:, lang_id] += np.bincount(
                    word_ids, log_probs[buckets], len(vocabulary)
                )
        candidates = self.written_in_script[scripts]
        has_candidate = candidates.any(axis=1)
        # N-grams of different lengths overlap, so average their log-likelihoods.
        scores = np.where(candidates, scores / len(NGRAM_LENGTHS), -np.inf)
        scores[~has_candidate] = 0
        return (
            np.maximum(scores - scores.max(axis=1, keepdims=True), _EXCLUDED_SCORE),
            has_candidate,
        )


def train_language_model(
    labelled_df: DataFrame, texts_per_language: int = 10_000
) -> LanguageModel:
    """Train the model on the rows where ``text`` and ``lang`` are both non-null.

    Languages with more than ``texts_per_language`` texts are downsampled to about that many by
    text hash. N-grams are counted on the executors and only the totals are collected: at most
    ``NGRAM_BUCKETS`` per language, for up to ``MAX_LANGUAGES`` languages.
    """
    labelled_df = labelled_df.select(text_column(), col("lang").cast("string")).dropna(
        subset="lang"
    )
    lang_counts_df = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    lang_counts = dict(lang_counts_df.take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    languages = list(lang_counts)
    num_features = NGRAM_BUCKETS + SCRIPT_CODES

    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    lang_count = get(
        lit(list(lang_counts.values())).cast("array<long>"), lang_index.cast("int")
    )
    sample_df = labelled_df.filter(
        pmod(xxhash64("text"), lang_count) < texts_per_language
    )

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        counts = np.zeros((len(languages), num_features))
        for batch in iter_text_slices(batches):
            lang_ids = batch["language"].to_numpy()
            for lang_id in np.unique(lang_ids):
                counts[lang_id] += _count_features(
                    batch["text"].filter(lang_ids == lang_id)
                )
        yield {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    sample_df = sample_df.select("text", lang_index.alias("language"))
    totals = map_partitions(
        sample_df, count_partition_features, "cell long, count double"
    )
    totals = totals.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), num_features))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    has_features = counts.any(axis=1)
    ngram_counts, script_counts = np.split(
        counts[has_features], [NGRAM_BUCKETS], axis=1
    )
    ngram_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages=[language for language, seen in zip(languages, has_features) if seen],
        ngram_log_probabilities=np.log(ngram_probs + _SMOOTHING / NGRAM_BUCKETS)
        .astype(np.float32)
        .T,
        written_in_script=(
            script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True)
        ).T,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Classify each row's full text, returning ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    Each span has a ``lang`` and zero-based character offsets ``start`` and ``end`` (exclusive).
    ``lang_pred`` is the language with the most words, with ties going to the one with more training
    texts. ``score`` is the fraction of words in that language. Words in an unknown script are
    merged into a neighbouring span and do not increase the score.

    Null texts and texts without letters get ``und`` and score 0, as do all rows if the model is
    empty. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            **_predict_languages(batch["text"], broadcast_model.value, switch_penalty),
        }

    spans_type = "array<struct<lang: string, start: long, end: long>>"
    schema = f"doc_id long, lang_pred string, score double, spans {spans_type}"
    return map_texts(select_texts(docs), predict_batch, schema)


def viterbi(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the most likely state sequence for each text. ``word_ids`` index rows of ``scores``.

    Decoding is vectorised across texts, one word position per step, skipping finished texts.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )

    # A state's predecessor is either itself or the best state, so backtracking only needs one
    # switch flag per state and the best state at each step.
    path_scores = np.zeros((len(lengths), scores.shape[1]))
    best_states = np.empty(len(word_ids), int)
    switched = np.empty((len(word_ids), scores.shape[1]), bool)
    for step, num_active in enumerate(active_counts):
        positions = starts[:num_active] + step
        active = path_scores[:num_active]
        switch_scores = active.max(axis=1, keepdims=True) - switch_penalty
        best_states[positions], switched[positions] = (
            active.argmax(axis=1),
            active < switch_scores,
        )
        np.maximum(active, switch_scores, out=active)
        active += scores[word_ids[positions]]

    path = np.empty(len(word_ids), int)
    states = path_scores.argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        positions = starts[: active_counts[step]] + step
        active = states[: active_counts[step]]
        path[positions] = active
        np.copyto(active, best_states[positions], where=switched[positions, active])
    return path


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> Columns:
    if not model.languages:
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": np.zeros(len(texts)),
            "spans": [[]] * len(texts),
        }
    labels = pa.array([*model.languages, UNDETERMINED])
    words = split_into_letter_runs(texts)
    scores, has_candidate = model.score_words(words.vocabulary)
    path = viterbi(scores, words.ids, words.offsets, switch_penalty)
    text_ids = offsets_to_segment_ids(words.offsets)

    votes = np.bincount(
        text_ids * len(labels) + path,
        has_candidate[words.ids],
        len(texts) * len(labels),
    )
    votes = votes.reshape(len(texts), -1)
    lengths = np.diff(words.offsets)
    boundaries = np.flatnonzero(np.append(run_start_mask(text_ids, path), True))
    first_word = boundaries[:-1]
    last_word = boundaries[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            labels.take(path[first_word]),
            words.starts[first_word],
            words.ends[last_word],
        ],
        ["lang", "start", "end"],
    )
    return {
        "lang_pred": labels.take(
            np.where(lengths > 0, votes.argmax(axis=1), len(model.languages))
        ),
        "score": votes.max(axis=1) / np.maximum(lengths, 1),
        "spans": to_arrow_list(spans, np.searchsorted(first_word, words.offsets)),
    }


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return the n-gram counts per bucket, concatenated with the word counts per script."""
    words = split_into_letter_runs(texts)
    word_counts = np.bincount(words.ids, minlength=len(words.vocabulary))
    scripts, ngrams = _extract_word_features(words.vocabulary)
    ngram_counts = sum(
        np.bincount(buckets, word_counts[word_ids], NGRAM_BUCKETS)
        for word_ids, buckets in ngrams
    )
    return np.concatenate(
        [ngram_counts, np.bincount(scripts, word_counts, SCRIPT_CODES)]
    )


def _extract_word_features(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each word's script and, per n-gram length, each n-gram's word id and hash bucket.

    Words are padded with a space on both sides so that n-grams capture word boundaries.
    """
    data, offsets = arrow_to_bytes(vocabulary)
    code_points = data.view(np.uint32)
    offsets = offsets // 4
    padded = np.insert(
        code_points, np.concatenate([offsets[:-1], offsets[1:]]), ord(" ")
    )
    word_ids = offsets_to_segment_ids(lengths_to_offsets(np.diff(offsets) + 2))
    ngrams = []
    for length in NGRAM_LENGTHS:
        buckets = (
            hash_windows(padded, length) // np.uint64(2**64 // NGRAM_BUCKETS)
        ).view(np.int64)
        within_word = word_ids[: len(buckets)] == word_ids[length - 1 :]
        ngrams.append((word_ids[: len(buckets)][within_word], buckets[within_word]))
    return script_table()[code_points[offsets[:-1]]], ngrams
