"""Test the pipeline end to end. The toxic texts and the email address are synthetic."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from policybook.llm.sources import read_tokenizer_file
from policybook.llm.tasks import materialize_to_scratch
from policybook.llm.token_memo import TOKEN_DTYPE
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def write_tables(directory, docs: DataFrame) -> str:
    docs.write.parquet(f"{directory}/documents.parquet")
    toxic_label = col("text").contains("wretch").cast("int").alias("toxic")
    docs.filter("doc_id >= 100").select("doc_id", toxic_label).write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    footer = "All prices are subject to change without notice"
    words = generate_text(3, 90).split()
    wrapped = [
        "\n".join(" ".join(words[i : i + n]) for i in range(0, 90, n)) for n in (10, 30)
    ]
    dirty_docs = {
        0: f"{generate_text(0, 30)} you wretch, you wretch",
        1: f"{generate_text(1, 30)}\n{footer}",
        2: f"{generate_text(2, 30)}\n{footer}.",
        3: wrapped[0],
        4: wrapped[1],
        5: wrapped[0],
        6: "write to kim@example.org",
    }
    clean_docs = {n: generate_text(n, 30) for n in range(100, 160)}
    toxic_docs = {n: f"wretch {generate_text(n, 30)} wretch" for n in range(160, 190)}
    source = write_tables(
        tmp_path, make_corpus(spark, (dirty_docs | clean_docs | toxic_docs).items())
    )

    tokenizer = Tokenizer.from_str(read_tokenizer_file(spark, "byte_bpe_50k.json"))
    chunks = collect_rows(corpus_pipeline.run(spark, source), "doc_id", "ids")
    texts = {
        n: tokenizer.decode(np.frombuffer(ids, TOKEN_DTYPE)[:-1].tolist())
        for n, ids in chunks
    }
    masked = texts.pop(6)
    assert (
        masked.startswith("write to ")
        and masked.endswith(".org")
        and masked != dirty_docs[6]
    )
    assert texts == clean_docs | {
        1: dirty_docs[1],
        2: generate_text(2, 30),
        3: wrapped[0],
    }


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    docs = make_edge_case_corpus(spark)
    source = write_tables(tmp_path, docs)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize_to_scratch(stage(spark, docs, source))
        assert docs.dtypes == make_edge_case_corpus(spark).dtypes
    expected = set(EDGE_CASE_ROWS) - {EDGE_CASE_ROWS[2]}
    assert_same_rows(docs.select("doc_id", "text"), expected)
    first_chunks_df = pack(spark, docs, source).filter("start = 0").select("doc_id")
    assert_same_rows(first_chunks_df, [row[:1] for row in expected])


def test_empty_input(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_tables(tmp_path, make_corpus(spark, [])))
        )
        == []
    )
