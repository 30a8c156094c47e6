"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the source directory. Every stage
except the last preserves its input columns; ``n_chars`` is updated when the text changes.

All stages handle edge cases. Null text stays null and is packed as an empty string. Rows without
an id are never treated as duplicates. Duplicate rows and blank texts are each deduplicated to one
row. Text is never truncated, extra columns of any name are passed through, and empty input
produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from policybook.llm.line_dedup import drop_duplicate_lines
from policybook.llm.near_duplicates import drop_near_duplicates
from policybook.llm.packing import pack_documents
from policybook.llm.pii import mask_personal_data
from policybook.llm.sources import (
    END_OF_DOCUMENT,
    read_corpus_table,
    get_surrogate_key,
    read_tokenizer_file,
)
from policybook.llm.stages import run_stages, build_stage_report
from policybook.llm.toxicity import drop_toxic, train_toxicity_model
from policybook.session import create_session
from policybook.sources.files import Location
from policybook.sources.scratch import shared_folder
from policybook.sources.warehouse import Warehouse


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents with no remaining lines."""
    return drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (names, addresses, numbers and secrets) with surrogate values."""
    return mask_personal_data(docs, get_surrogate_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks into 2,048-token sequences."""
    return pack_documents(
        docs, read_tokenizer_file(spark, "byte_bpe_50k.json"), END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    If ``target`` is set, each stage's output is persisted in that warehouse and an interrupted run
    resumes from there. Outputs before the ``pii`` stage still contain PII. Without a ``target``,
    all outputs are deleted when the application exits.
    """
    target = target or Location(spark, shared_folder(spark)).create_temporary_subfolder(
        "stages"
    )
    return run_stages(STAGES, sf_dir, Warehouse(spark, target), side_tables=["labels"])


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print how much data each stage retained."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="folder of the documents and labels"
    )
    parser.add_argument(
        "--target", required=True, help="warehouse for the stages' results"
    )
    parser.add_argument("--master", help="Spark master; by default spark-submit's")
    args = parser.parse_args(argv)
    spark = create_session(args.master)
    run(spark, args.source, args.target)
    build_stage_report(STAGES, args.source, Warehouse(spark, args.target)).show()


if __name__ == "__main__":
    main()
