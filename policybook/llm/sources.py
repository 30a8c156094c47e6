"""Load the tables, tokenizer files and PII surrogate key used by the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from policybook.sources.files import Location

END_OF_DOCUMENT = 1
# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.policybook.pii.secret"


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_tokenizer_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> str:
    """Read a vocabulary file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    A path without a URI scheme is local to the submitting machine. Executors receive the content
    by broadcast.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    uri = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    return Location(spark, f"{uri}/{name}").read_text()


def get_surrogate_key(spark: SparkSession) -> str | None:
    """Return the secret key used to generate PII surrogates, or None if it is not configured."""
    return spark.conf.get(SURROGATE_KEY_SETTING, None)
