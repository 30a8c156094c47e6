"""Test language identification. The sentences defined here are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from policybook.llm.arrays import lengths_to_offsets
from policybook.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
    viterbi,
)
from policybook.llm.queries import document_languages
from policybook.llm.sources import read_corpus_table
from policybook.operators.frames import constant_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_edge_case_corpus
from tests.support import assert_same_rows, collect_rows

ENGLISH = "the weather was fine and the children were playing with their friends in the garden"
GERMAN = (
    "das Wetter war schön und die Kinder spielten mit ihren Freunden draußen im Garten"
)
RUSSIAN = "погода была хорошая и дети играли со своими друзьями в саду"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [(ENGLISH, "en"), (ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru")]
    rows += [(None, "fr"), ("unlabelled", None)]
    return train_language_model(constant_table(spark, rows, ["text", "lang"]))


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    documents = read_corpus_table(spark, sample, "documents")
    predictions = document_languages(spark, sample)
    held_out = predictions.filter("held_out").join(documents, "doc_id")
    assert (
        held_out.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )

    mislabelled = expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    documents.withColumn("lang", mislabelled).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        document_languages(spark, str(tmp_path)), collect_rows(predictions)
    )


def test_splits_multilingual_text_into_spans(spark, model):
    parts = {"en": ENGLISH, "de": "die Kinder spielten mit ihren Freunden", "ru": "ещё"}
    text = "🙂 " + ". ".join(parts.values())
    row = identify_languages(make_corpus(spark, [(1, text)]), model).first()
    assert {lang: text[start:end] for lang, start, end in row.spans} == parts
    assert (row.lang_pred, row.score) == ("en", 15 / 22)


def test_switch_penalty_prevents_split_on_single_foreign_word(spark, model):
    docs = make_corpus(spark, [(1, f"{ENGLISH} im {ENGLISH}")])
    span_counts = [
        len(identify_languages(docs, model, penalty).first().spans)
        for penalty in (0, 20)
    ]
    assert span_counts == [3, 1]


def test_scores_long_text_in_full_and_unknown_script_as_zero(spark, model):
    docs = make_corpus(
        spark, [(1, f"{ENGLISH} " * 500 + f"{GERMAN} " * 1_000), (2, "日本語")]
    )
    results = identify_languages(docs, model).select("lang_pred", F.round("score", 1))
    assert_same_rows(results, [("de", 0.7), ("en", 0.0)])


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 7, 1, 7, 5]
    scores = rng.normal(size=(sum(lengths), 3))
    offsets = lengths_to_offsets(lengths)
    paths = viterbi(scores, np.arange(len(scores)), offsets, switch_penalty=0.8)
    for start, end in pairwise(offsets):

        def score_path(path: tuple[int, ...]) -> float:
            switches = sum(a != b for a, b in pairwise(path))
            return (
                sum(scores[start + i, state] for i, state in enumerate(path))
                - 0.8 * switches
            )

        assert tuple(paths[start:end]) == max(
            product(range(3), repeat=end - start), key=score_path
        )


def test_edge_case_rows(spark, model):
    assert model.languages == ["en", "de", "ru"]
    results = identify_languages(make_edge_case_corpus(spark), model).selectExpr(
        "doc_id", "lang_pred = 'und'"
    )
    assert_same_rows(
        results,
        [
            (doc_id, not any(map(str.isalpha, text or "")))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_empty_input_and_empty_training_set(spark, model):
    assert collect_rows(identify_languages(make_corpus(spark, []), model)) == []
    empty_model = train_language_model(
        make_corpus(spark, []).withColumn("lang", lit("en"))
    )
    assert collect_rows(
        identify_languages(make_corpus(spark, [(1, "a")]), empty_model)
    ) == [(1, "und", 0, [])]
