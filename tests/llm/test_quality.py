"""Test document quality metrics against a SQL reference, and host-level filtering."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, expr, lit

from policybook.llm.quality import (
    extract_domain,
    evaluate_document_quality,
    evaluate_host_quality,
)
from policybook.llm.queries import document_quality
from policybook.operators.frames import constant_table
from policybook.plain_sql import load_statement
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def assert_counts_match_sql(spark, source: str, file_pattern: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{source}/{file_pattern}'")
        expected = connection.sql(load_statement("document_quality"))
        result = document_quality(spark, source)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_counts_match_sql_on_sample(spark, sample):
    assert_counts_match_sql(spark, sample, "documents.parquet")


def test_counts_match_sql_on_edge_case_texts(spark, tmp_path):
    rng, fragments = random.Random(0), [
        *"ab🙂#|\xa0\x1c\t\r\v",
        " a ",
        " b ",
        " a ",
        "\n",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(400)]
    docs = make_corpus(
        spark, enumerate([*texts, *(text for _, text in EDGE_CASE_ROWS)])
    )
    docs = docs.withColumn("source", expr("string(length(text) div 20)"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_counts_match_sql(spark, str(tmp_path), "documents.parquet/*.parquet")


def test_rejects_low_quality_host_unless_it_has_few_pages(large):
    page_counts = {
        "https://WWW.Spam.example/a": (10, 90),
        "http://small.example": (1, 2),
    }
    page_counts |= {"no url": (1, 30)} | {
        f"http://site{n}.example": (18, n % 4) for n in range(30)
    }
    rows = [
        (url, text)
        for url, (num_good, num_bad) in page_counts.items()
        for text in [generate_text(0, 50)] * num_good + ["buy it now " * 20] * num_bad
    ]
    pages_df = constant_table(large, rows, ["url", "text"]).withColumn("doc_id", lit(1))
    quality_df = evaluate_document_quality(pages_df, extract_domain(col("url")))
    kept_counts = dict(collect_rows(quality_df.groupBy("host").agg(count_if("kept"))))
    hosts = ["spam.example", "small.example", None, "site3.example"]
    assert [kept_counts[host] for host in hosts] == [0, 1, 1, 18]


def test_estimates_prior_from_host_failure_rates(spark):
    rng = np.random.default_rng(0)
    rates = rng.beta(2, 8, size=3_000)
    rows = [
        (host, bool(rng.random() < rates[host]))
        for host in range(3_000)
        for _ in range(10)
    ]
    hosts = evaluate_host_quality(
        constant_table(spark, rows, ["host", "base_failed"])
    ).collect()
    for host in hosts:
        assert host.host_failure_rate == pytest.approx(
            (host.failures + 2) / 20, abs=0.03
        )


def test_edge_case_rows(spark):
    quality_df = evaluate_document_quality(make_edge_case_corpus(spark)).select(
        "doc_id", "n_words", "kept", "host_rejected"
    )
    word_counts = [
        (doc_id, len((text or "").split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        quality_df, [(doc_id, n, n >= 50, False) for doc_id, n in word_counts]
    )


def test_empty_input(spark):
    assert (
        collect_rows(evaluate_document_quality(make_corpus(spark, []), lit("host")))
        == []
    )
