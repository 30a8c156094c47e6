"""Document keys and helpers for joining operator results back to the input rows.

A document is keyed by its ``doc_id`` and a hash of its text, the ``variant``. Rows with the same id
but different text therefore get separate results, while rows that match on both count as one
document and get the same result. Documents are ordered by the same two columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when

DOCUMENT_KEY = ["doc_id", "variant"]


def text_column() -> Column:
    """Return ``text`` cast to string, so it has the right type even if every value is null."""
    return col("text").cast("string").alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, avoiding name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), text_column())


def select_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and ``text``, dropping rows with a null id or text."""
    return (
        select_texts(docs)
        .dropna()
        .select("doc_id", F.hash("text").alias("variant"), "text")
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Wrap each input row in the struct ``row`` and join it to ``results`` on the document key.

    ``results`` must have at most one row per document. It should be materialized so that adaptive
    query execution can split the join if ``docs`` is skewed on one id.
    """
    keyed_rows = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        F.hash(text_column()).alias("variant"),
    )
    return keyed_rows.join(results, DOCUMENT_KEY, how)


def row_text() -> Column:
    """Return the ``text`` field of the struct ``row`` as a string."""
    return col("row.text").cast("string")


def replace_text(joined: DataFrame, text: Column) -> DataFrame:
    """Flatten the struct ``row``, replacing its ``text`` and updating ``n_chars`` if present."""
    row = col("row").withField("text", text)
    if "n_chars" in joined.schema["row"].dataType.names:
        length = F.length(text).cast(joined.schema["row"].dataType["n_chars"].dataType)
        row = row.withField("n_chars", length)
    is_unchanged = text.eqNullSafe(col("row.text"))
    return joined.select(inline(array(when(is_unchanged, col("row")).otherwise(row))))
