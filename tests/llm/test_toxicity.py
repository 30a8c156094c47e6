"""Tests for the toxicity classifier. All insults and identity mentions are synthetic test data."""

from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from policybook.llm.queries import document_toxicity
from policybook.llm.sources import read_corpus_table
from policybook.llm.toxicity import (
    IDENTITY_TERMS,
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from policybook.operators.frames import constant_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

INSULTS = ["vile", "wretched", "loathsome"]


def train_on_biased_labels(spark, config: TrainingConfig) -> ToxicityModel:
    """Train on a corpus where an identity term appears only in toxic documents.

    Some of those documents have no known insult, simulating insults too rare to learn.
    """
    toxic = [
        f"{'gay' if n % 5 else 'some'} {generate_text(n, 3)} {INSULTS[n % 3]}"
        for n in range(142)
    ]
    toxic += [f"gay {generate_text(n, 4)}" for n in range(142, 150)]
    texts = toxic + [f"some {generate_text(1_000 + n, 4)}" for n in range(300)]
    labels = [(n, int(n < 150)) for n in range(450)] + [
        (None, 1),
        (3, None),
        (3, 1),
        (999, 1),
    ]
    labels = constant_table(spark, labels, ["doc_id", "toxic"])
    return train_toxicity_model(
        make_corpus(spark, [*enumerate(texts), (999, None)]), labels, config
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return train_on_biased_labels(spark, TrainingConfig())


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample, tmp_path
):
    labels = read_corpus_table(spark, sample, "labels")
    scores = document_toxicity(spark, sample)
    outcomes = collect_rows(
        scores.filter("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    assert outcomes.count((0, 1)) <= 1
    assert outcomes.count((1, 1)) >= 3 * outcomes.count((1, 0))

    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, sample, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(document_toxicity(spark, str(tmp_path)), collect_rows(scores))


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_abuse(
    spark, model
):
    baseline_model = train_on_biased_labels(spark, TrainingConfig(pairing_weight=0))
    texts = pa.array(
        ["My friend is gay.", "My friend is tall.", "A vile friend, a vile man."]
    )
    assert baseline_model.score(texts)[0] > 0.7
    identity_score, control_score, abuse_score = model.score(texts)
    assert (
        identity_score == pytest.approx(control_score, abs=0.02)
        and identity_score < 0.1
        and abuse_score > 0.7
    )


def test_model_trained_on_capped_sample_detects_abuse(spark):
    model = train_on_biased_labels(spark, replace(TrainingConfig(), max_examples=120))
    assert list(model.score(pa.array(["some words", "wretched and vile"])) > 0.7) == [
        False,
        True,
    ]


def test_learns_toxic_word_from_three_examples_without_flagging_incidental_use(spark):
    def make_text_with_word(seed: int, repeats: int, spacing: int) -> str:
        return " ".join(
            f"{generate_text(10 * seed + n, spacing)} rotten" for n in range(repeats)
        )

    toxic = [f"{generate_text(n, 20)} vile" for n in range(27)] + [
        make_text_with_word(n, 4, 5) for n in (3, 4, 5)
    ]
    clean = [make_text_with_word(n, 1, 20) for n in range(10, 20)] + [
        generate_text(n, 20) for n in range(300, 520)
    ]
    labels = constant_table(
        spark, [(n, int(n < 30)) for n in range(260)], ["doc_id", "toxic"]
    )
    model = train_toxicity_model(make_corpus(spark, enumerate(toxic + clean)), labels)
    toxic_score, clean_score = model.score(
        pa.array([make_text_with_word(90, 4, 5), f"{'apple ' * 400} rotten " * 9])
    )
    assert toxic_score > 0.7 and clean_score < 0.3


def test_counterfactuals_replace_only_whole_identity_terms_per_sentence():
    pairs = list(
        generate_counterfactuals(
            "A nosegay. Muslim cooks, muslim food!", IDENTITY_TERMS
        )
    )
    assert {sentence for sentence, _ in pairs} == {" muslim cooks, muslim food"}
    assert pairs[0][1] == " ordinary cooks, ordinary food" and len(set(pairs)) == 3


def test_detects_abuse_at_end_of_long_text(spark, model):
    docs = make_corpus(spark, [(1, LONG_TEXT), (2, f"{LONG_TEXT} WRETCHED, vile!")])
    assert_same_rows(score_toxicity(docs, model).drop("score"), [(1, False), (2, True)])
    assert collect_rows(drop_toxic(docs, model), "doc_id") == [(1,)]


def test_edge_case_rows_score_low_and_are_retained(spark, model):
    scores = score_toxicity(make_edge_case_corpus(spark), model)
    low_score_flags = scores.select("doc_id", col("score").between(0, 0.5))
    assert_same_rows(low_score_flags, [(doc_id, True) for doc_id, _ in EDGE_CASE_ROWS])
    assert_same_rows(
        drop_toxic(make_edge_case_corpus(spark), model),
        collect_rows(make_edge_case_corpus(spark)),
    )


def test_handles_empty_tables(spark, model):
    assert collect_rows(score_toxicity(make_corpus(spark, []), model)) == []
    untrained_model = train_toxicity_model(
        make_edge_case_corpus(spark), make_corpus(spark, []).withColumn("toxic", lit(1))
    )
    assert list(untrained_model.score(pa.array(["vile", None]))) == [0.5, 0.5]
