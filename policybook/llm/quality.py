"""Document-level and host-level quality filters.

If most of a host's documents fail the quality rules, even those that pass are unreliable. Each
host's failure rate is shrunk towards the mean across hosts, using a fitted beta prior, so that a
small host is not rejected for a few bad pages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
    var_samp,
)

from policybook.llm.arrays import (
    arrow_to_bytes,
    range_coverage_mask,
    offsets_to_segment_ids,
    segment_sums,
)
from policybook.llm.documents import text_column
from policybook.llm.tasks import Columns, map_texts, materialize_to_scratch
from policybook.llm.words import WordBatch, split_on_whitespace
from policybook.operators.joins import skew_safe_join

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
# Bounds on the prior's strength (its effective sample size, in documents).
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting short or repetitive documents and hosts with high failure rates."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercase host name without ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.|\.$", "")


def evaluate_document_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``compute_document_stats`` counts with ``base_failed``, ``kept`` and host results.

    A row is kept if it passes the document rules and its host is not rejected. Rows with a null
    host are checked against the document rules only. Null and empty texts fail the minimum word
    count. Duplicate rows and rows with a null id are all counted, and empty input returns no rows.
    """
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    doc_stats = materialize_to_scratch(
        compute_document_stats(docs, host).withColumn(
            "base_failed", too_short | too_repetitive
        )
    )
    host_quality = evaluate_host_quality(doc_stats, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    host_rejected = col("host_rejected").eqNullSafe(True)
    return skew_safe_join(doc_stats, host_quality, "host").select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & ~host_rejected).alias("kept"),
        "host",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
    )


def evaluate_host_quality(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``base_failed`` by ``host`` into a smoothed failure rate and a rejection flag."""
    host_stats = materialize_to_scratch(
        doc_results.dropna(subset="host")
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("base_failed").alias("failures"))
    )
    mean, strength = _estimate_beta_prior(host_stats)
    rate = (col("failures") + mean * strength) / (col("documents") + strength)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def compute_document_stats(docs: DataFrame, host: Column | str = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` and five counts over each full text. Other columns are ignored.

    Words are split on ASCII whitespace, and ``word_chars`` counts their characters. ``n_symbols``
    counts the ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a trigram that occurs more than once in the text.
    """

    def compute_batch_stats(batch: pa.RecordBatch) -> Columns:
        words = split_on_whitespace(batch["text"])
        data, offsets = arrow_to_bytes(words.vocabulary)
        char_counts = segment_sums(data & 0xC0 != 0x80, offsets)
        symbol_counts = segment_sums(
            np.isin(data, list(SYMBOLS), kind="table"), offsets
        )
        texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        return {
            "doc_id": batch["doc_id"],
            "host": batch["host"],
            "n_words": np.diff(words.offsets),
            "word_chars": segment_sums(char_counts[words.ids], words.offsets),
            "n_symbols": segment_sums(symbol_counts[words.ids], words.offsets),
            "n_dup_lines": list(map(_count_duplicate_lines, texts)),
            "n_repeat_words": segment_sums(_repeated_window_mask(words), words.offsets),
        }

    host = col(host) if isinstance(host, str) else host
    rows = docs.select(
        col("doc_id").cast("long"), host.cast("string").alias("host"), text_column()
    )
    count_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return map_texts(
        rows, compute_batch_stats, f"doc_id long, host string, {count_schema}"
    )


def _estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior's mean and strength to the host failure rates by the method of moments.

    Hosts are weighted equally so that the largest does not dominate. The observed variance is the
    sampling variance plus ``1 / (strength + 1)`` of the remaining Bernoulli variance.
    """
    rate = col("failures") / col("documents")
    moments = host_stats.agg(avg(rate), var_samp(rate), avg(1 / col("documents")))
    mean, variance, sampling_share = moments.first()
    if variance is None or not 0 < mean < 1 or sampling_share == 1:
        return mean or 0.0, WEAKEST_PRIOR
    overdispersion = (variance / (mean * (1 - mean)) - sampling_share) / (
        1 - sampling_share
    )
    strength = 1 / overdispersion - 1 if overdispersion > 0 else STRONGEST_PRIOR
    return mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: WordBatch) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in its text.

    Windows are extended one word at a time, and those that become unique are pruned at each step.
    """
    starts = np.flatnonzero(words.following() >= REPEAT_WINDOW - 1)
    group_ids = offsets_to_segment_ids(words.offsets)[starts]
    for offset in range(REPEAT_WINDOW):
        prefix_keys = group_ids * len(words.vocabulary) + words.ids[starts + offset]
        _, group_ids, group_sizes = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    return range_coverage_mask(starts, starts + REPEAT_WINDOW, len(words.ids))
