"""Queries that run each corpus operator on a full table in ``source`` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2

from policybook.llm import bpe, packing
from policybook.llm.language import identify_languages, train_language_model
from policybook.llm.line_dedup import deduplicate_lines
from policybook.llm.near_duplicates import jaccard_join
from policybook.llm.neighbours import build_index, search
from policybook.llm.passage_dedup import deduplicate_passages
from policybook.llm.pii import pseudonymise
from policybook.llm.quality import evaluate_document_quality
from policybook.llm.sources import (
    END_OF_DOCUMENT,
    read_corpus_table,
    get_surrogate_key,
    read_tokenizer_file,
)
from policybook.llm.toxicity import train_toxicity_model, score_toxicity


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by cosine similarity."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language and spans. A quarter are ``held_out`` from training."""
    documents = read_corpus_table(spark, source, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity. A third of the labels are ``held_out`` from training."""
    documents = read_corpus_table(spark, source, "documents")
    held_out = _in_fold(1, folds=3)
    model = train_toxicity_model(
        documents, read_corpus_table(spark, source, "labels").filter(~held_out)
    )
    predicted = col("rejected").cast("int").alias("predicted")
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def passage_deduplication(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    return deduplicate_passages(read_corpus_table(spark, source, "documents"))


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return jaccard_join(read_corpus_table(spark, source, "documents"))


def token_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    ranks = bpe.parse_ranks(
        read_tokenizer_file(spark, "byte_bpe_50k.tiktoken", tokenizers)
    )
    return bpe.round_trip(read_corpus_table(spark, source, "documents"), ranks).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace the PII in each document with surrogates."""
    return pseudonymise(
        read_corpus_table(spark, source, "documents"), get_surrogate_key(spark)
    )


def line_deduplication(spark: SparkSession, source: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence."""
    return deduplicate_lines(read_corpus_table(spark, source, "documents"))


def packing_plan(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    documents = read_corpus_table(spark, source, "documents")
    tokenizer = read_tokenizer_file(spark, "byte_bpe_50k.json", tokenizers)
    chunks = packing.tokenize_and_chunk(documents, tokenizer, END_OF_DOCUMENT).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(chunks, packing.estimate_num_groups(documents))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the filters."""
    return evaluate_document_quality(
        read_corpus_table(spark, source, "documents"), host="source"
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
