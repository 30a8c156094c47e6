"""A toxicity classifier trained to be insensitive to which identity group a text mentions.

Abuse often names a group, so a plain classifier learns that the name itself is toxic and rejects
neutral texts about that group. Here each labelled sentence with an identity term is paired with
copies in which the term is swapped, and the loss penalises any change in the logit (counterfactual
logit pairing; Garg et al., AIES 2019).

The model is a sparse logistic regression on unigrams, word stems and bigrams. A feature's value is
its highest count in any one passage, so isolated matches across a long text do not add up to a high
score. Weights are non-negative, so harmless text around an insult cannot mask it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from policybook.llm.arrays import (
    hash_strings,
    hash_windows,
    offsets_to_segment_ids,
    run_start_mask,
)
from policybook.llm.documents import text_column, select_texts
from policybook.llm.tasks import (
    Columns,
    to_arrow_list,
    map_partitions,
    map_texts,
    materialize_to_scratch,
    make_text_udf,
)
from policybook.llm.words import split_into_letter_runs
from policybook.operators.frames import first_per_key, union_all
from policybook.operators.skew import shuffle_partitions

# Identity terms for orientation, gender, religion, origin, age and disability. Terms on the same
# line are interchangeable, and the first one is the neutral term.
IDENTITY_TERMS = (
    "ordinary gay lesbian bisexual transgender trans queer homosexual heterosexual nonbinary",
    "ordinary muslim jewish christian catholic protestant buddhist hindu sikh atheist",
    "ordinary black white asian african european hispanic latino latina arab mexican indian",
    "ordinary male female elderly teenage blind deaf disabled",
    "people women men gays lesbians muslims jews christians hindus immigrants refugees",
    "person woman man jew immigrant refugee",
)
STEM_LETTERS = 4
PASSAGE_WORDS = 150
# Possible feature values: one, two, three, or four or more occurrences in a passage.
LEVELS = (1, 2, 3, 4)
SWAPS_PER_TERM = 3
_UTF32_BYTES = 4
_SWAP_BATCH_SIZE = 256
_SENTENCE_PATTERN = regex.compile(r"[^.!?\n]+")
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    ``max_examples`` caps the number of training examples, half for each class, and ``max_features``
    caps the number of model features. ``min_evidence`` is the minimum G statistic, summed over
    levels, for a feature to be considered. ``pairing_weight`` scales the penalty on the squared
    logit difference between a sentence and its counterfactual; 0 gives a plain classifier.
    ``miss_cost`` multiplies the predicted odds, so that a text with a 50% chance of being toxic
    reaches the default threshold of 0.7.
    """

    max_examples: int = 10_000
    max_features: int = 2_048
    min_evidence: float = 12.0
    lasso: float = 0.1
    ridge: float = 0.01
    pairing_weight: float = 5.0
    miss_cost: float = 2.5
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: the selected feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text_ids, feature_ids, values = _build_design_matrix(texts, self.features)
        return _sigmoid(
            self.bias
            + np.bincount(text_ids, self.weights[feature_ids] * values, len(texts))
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Labels with a missing id, value or text are ignored. An id with conflicting labels counts as
    toxic, and only one text is used per id. Unless both classes have examples, every text scores
    the smoothed fraction of toxic examples.

    Texts stay on the executors. The driver collects only each example's feature values and one
    number for each pair of features that a swap changes together.
    """
    sampled_labels, sampling_bias = _sample_labels(labels, config.max_examples)
    # There are at most ``max_examples`` ids, so broadcast them to avoid shuffling the corpus.
    examples = select_texts(docs).dropna().join(broadcast(sampled_labels), "doc_id")
    examples = examples.repartition(shuffle_partitions(docs.sparkSession), "doc_id")
    examples = materialize_to_scratch(
        first_per_key(examples, ["doc_id"], [xxhash64("text")])
    )
    num_toxic, num_examples = examples.agg(count_if("toxic"), count("*")).first()
    features = _select_features(examples, num_toxic, num_examples - num_toxic, config)

    design, targets = _collect_examples(examples, features)
    swap_matrix = _build_counterfactual_matrix(
        examples, features, config.identity_terms
    )
    weights, bias = _fit(design, targets, config.pairing_weight * swap_matrix, config)
    if weights.any():
        bias += np.log(config.miss_cost)
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], bias - sampling_bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, a document-level ``score`` from 0 to 1, and a ``rejected`` flag.

    A null or empty text scores the same as one with no model features. Duplicate rows and null ids
    are preserved, and other columns are ignored.
    """
    scores = docs.select(
        col("doc_id").cast("long"), _toxicity_score(docs, model).alias("score")
    )
    return scores.withColumn("rejected", col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would reject, leaving all columns unchanged."""
    return docs.filter(_toxicity_score(docs, model) < threshold)


def generate_counterfactuals(
    text: str, identity_terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield sentence pairs in which an identity term is swapped for a neutral or different one."""
    term_groups = [line.split() for line in identity_terms]
    alternatives = {term: group for group in term_groups for term in group[1:]}
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        parts = regex.split(r"([\p{L}\p{M}]+)", sentence)
        for term in sorted(alternatives.keys() & parts):
            neutral, *other_terms = (
                other for other in alternatives[term] if other != term
            )
            seed = xxhash.xxh3_64_intdigest(sentence)
            other_terms.sort(key=lambda other: xxhash.xxh3_64_intdigest(other, seed))
            for replacement in [neutral, *other_terms][:SWAPS_PER_TERM]:
                yield sentence, "".join(
                    replacement if part == term else part for part in parts
                )


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.score, "double")(text_column())


def _sample_labels(labels: DataFrame, max_examples: int) -> tuple[DataFrame, float]:
    """Return a stratified sample of the labels and the logit offset that the sampling introduces."""
    labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    class_filters = [col("toxic"), ~col("toxic")]
    max_per_class = max_examples // 2
    class_sizes = labels.agg(*map(count_if, class_filters)).first()
    toxic_fraction, clean_fraction = (
        min(1, max_per_class / max(size, 1)) for size in class_sizes
    )
    samples = [
        labels.filter(c).orderBy(xxhash64("doc_id")).limit(max_per_class)
        for c in class_filters
    ]
    return union_all(samples), float(np.log(toxic_fraction / clean_fraction))


def _select_features(
    examples: DataFrame, num_toxic: int, num_clean: int, config: TrainingConfig
) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic examples, by G statistic.

    The statistic is summed over levels, so a few texts that repeat a word can count as much as many
    that mention it once.
    """
    if not num_toxic or not num_clean:
        return np.zeros(0, np.int64)

    def count_features(batch: pa.RecordBatch) -> Columns:
        hashes, positions, word_text_ids = _extract_features(batch["text"])
        features, feature_ids = np.unique(hashes, return_inverse=True)
        text_ids, feature_ids, values = _max_passage_levels(
            feature_ids, positions, word_text_ids
        )
        entry_ids, level_ids = np.nonzero(values[:, None] >= LEVELS)
        group_keys, group_ids = np.unique(
            feature_ids[entry_ids] * len(LEVELS) + level_ids, return_inverse=True
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids[entry_ids]]
        return {
            "feature": features[group_keys // len(LEVELS)],
            "level": group_keys % len(LEVELS),
            "toxic": np.bincount(group_ids[is_toxic], minlength=len(group_keys)),
            "clean": np.bincount(group_ids[~is_toxic], minlength=len(group_keys)),
        }

    def log_likelihood(*counts: Column) -> Column:
        return sum(when(n > 0, n * log(n / sum(counts))).otherwise(0) for n in counts)

    toxic_freq = col("toxic")
    clean_freq = col("clean")
    g_statistic = 2 * (
        log_likelihood(toxic_freq, clean_freq)
        + log_likelihood(num_toxic - toxic_freq, num_clean - clean_freq)
        - log_likelihood(lit(num_toxic), lit(num_clean))
    )
    ranked_features = (
        map_texts(
            examples, count_features, "feature long, level byte, toxic int, clean int"
        )
        .groupBy("feature", "level")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(toxic_freq * num_clean > clean_freq * num_toxic)
        .groupBy("feature")
        # Sum as decimals so that task completion order cannot affect how ties are broken.
        .agg(F.sum(g_statistic.cast("decimal(16,6)")).alias("evidence"))
        .filter(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "feature")
    )
    return np.array(
        [row.feature for row in ranked_features.take(config.max_features)], np.int64
    )


def _collect_examples(
    examples: DataFrame, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the design matrix (one row per feature) and the labels to the driver."""

    def featurize(batch: pa.RecordBatch) -> Columns:
        text_ids, feature_ids, feature_values = _build_design_matrix(
            batch["text"], features
        )
        offsets = np.searchsorted(text_ids, np.arange(len(batch) + 1))
        return {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "columns": to_arrow_list(feature_ids, offsets),
            "values": to_arrow_list(feature_values, offsets),
        }

    schema = "doc_id long, toxic byte, columns array<int>, values array<byte>"
    table = map_texts(examples, featurize, schema).toArrow().sort_by("doc_id")
    design = np.zeros((len(features), len(table)), np.int8)
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    design[columns.flatten(), columns.value_parent_indices()] = values.flatten()
    return design, table["toxic"].to_numpy()


def _build_counterfactual_matrix(
    examples: DataFrame, features: np.ndarray, terms: Sequence[str]
) -> np.ndarray:
    """Build the matrix ``S`` such that ``w @ S @ w`` sums the squared logit changes of all swaps."""

    def compute_gram_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        texts = (text.as_py() for batch in batches for text in batch["text"])
        pairs = (
            pair for text in texts for pair in generate_counterfactuals(text, terms)
        )
        while pair_batch := list(islice(pairs, _SWAP_BATCH_SIZE)):
            deltas = np.zeros((len(pair_batch), len(features)), np.float32)
            for sign, sentences in zip((1, -1), zip(*pair_batch)):
                pair_ids, feature_ids, values = _build_design_matrix(
                    pa.array(sentences), features
                )
                deltas[pair_ids, feature_ids] += sign * values
            matrix = deltas.T @ deltas
            yield {"cell": np.flatnonzero(matrix), "product": matrix[matrix != 0]}

    totals = map_partitions(
        examples.select("text"), compute_gram_entries, "cell long, product double"
    )
    totals = totals.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    matrix = np.zeros((len(features), len(features)))
    matrix.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    return matrix / SWAPS_PER_TERM


def _fit(
    design: np.ndarray,
    targets: np.ndarray,
    pairing_penalty: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the lasso, ridge and pairing penalties by coordinate descent.

    Each Newton step stays within a trust region that shrinks as the coordinate converges (Genkin,
    Lewis and Madigan, Technometrics 2007). A pseudocount of 0.5 per class keeps the bias finite.
    """
    penalty_hessian = 2 * pairing_penalty + config.ridge * np.eye(len(design))
    weights, trust_radius = np.zeros(len(design)), np.ones(len(design))
    bias = float(np.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5)))
    logits = np.full(len(targets), bias)
    examples_by_feature = [np.flatnonzero(row).astype(np.int32) for row in design]

    def update_weight(feature: int) -> float:
        indices = examples_by_feature[feature]
        values = design[feature, indices]
        errors = _sigmoid(logits[indices]) - targets[indices]
        gradient = errors @ values + penalty_hessian[feature] @ weights + config.lasso
        bound_probs = _sigmoid(
            np.maximum(np.abs(logits[indices]) - trust_radius[feature] * values, 0)
        )
        curvature = (bound_probs * (1 - bound_probs)) @ values**2 + penalty_hessian[
            feature, feature
        ]
        step = max(
            min(-gradient / curvature, trust_radius[feature]),
            -trust_radius[feature],
            -weights[feature],
        )
        weights[feature] += step
        logits[indices] += step * values
        trust_radius[feature] = max(
            2 * abs(step), trust_radius[feature] / 2, 2 * _TOLERANCE
        )
        return abs(step)

    def run_sweep(features: Sequence[int]) -> float:
        nonlocal bias
        max_step = max(map(update_weight, features), default=0)
        scores = _sigmoid(np.append(logits, bias))
        step = np.clip(
            (targets.sum() + 0.5 - scores.sum()) / (scores @ (1 - scores)), -0.5, 0.5
        )
        bias += step
        logits[:] += step
        return max(max_step, abs(step))

    while run_sweep(range(len(design))) > _TOLERANCE:
        while run_sweep(np.flatnonzero(weights)) > _TOLERANCE:
            pass
    return weights, bias


def _build_design_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, feature index and value of each non-zero entry, sorted by text."""
    hashes, positions, word_text_ids = _extract_features(texts)
    feature_ids = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(feature_ids >= 0)
    text_ids, feature_ids, values = _max_passage_levels(
        feature_ids[matched].astype(np.int64), positions[matched], word_text_ids
    )
    order = np.argsort(text_ids, kind="stable")
    return text_ids[order], feature_ids[order], values[order]


def _max_passage_levels(
    feature_ids: np.ndarray, positions: np.ndarray, word_text_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each observed (text index, feature index) pair and its maximum level in any passage."""
    feature_ids, positions = np.divmod(
        np.sort(feature_ids * len(word_text_ids) + positions),
        max(len(word_text_ids), 1),
    )
    is_run_start = run_start_mask(feature_ids, word_text_ids[positions])
    # Pad between runs so that no passage window spans two features or two texts.
    padded_positions = positions + np.cumsum(is_run_start) * (
        len(word_text_ids) + PASSAGE_WORDS
    )
    levels = np.ones(len(padded_positions), np.int8)
    for lag in LEVELS[:-1]:
        levels[lag:] += padded_positions[lag:] - padded_positions[:-lag] < PASSAGE_WORDS
    starts = np.flatnonzero(is_run_start)
    return (
        word_text_ids[positions[starts]],
        feature_ids[starts],
        np.maximum.reduceat(levels, starts),
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return unigram, stem and bigram hashes, their word positions, and each word's text index."""
    words = split_into_letter_runs(texts)
    word_text_ids = offsets_to_segment_ids(words.offsets)
    hashes = words.hashes()
    stem_hashes = ~hash_strings(
        pc.binary_slice(words.vocabulary, 0, STEM_LETTERS * _UTF32_BYTES)
    )
    positions = np.arange(len(word_text_ids))
    bigram_starts = np.flatnonzero(word_text_ids[:-1] == word_text_ids[1:])
    features = np.concatenate(
        [hashes, stem_hashes[words.ids], hash_windows(hashes, 2)[bigram_starts]]
    )
    return (
        features.view(np.int64),
        np.concatenate([positions, positions, bigram_starts]),
        word_text_ids,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
