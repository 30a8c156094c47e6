"""Corpus-wide removal of exact and near-duplicate lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from policybook.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_documents,
    row_text,
    select_texts,
    join_document_results,
    replace_text,
)
from policybook.llm.minhash import CharacterShingles, Similarity
from policybook.llm.similarity import cluster_by_similarity
from policybook.llm.tasks import materialize_to_scratch
from policybook.operators.frames import with_pushdown_barrier

LINE_SIMILARITY = Similarity(CharacterShingles(5), threshold=0.8, recall=0.999)


def deduplicate_lines(docs: DataFrame, rule: Similarity = LINE_SIMILARITY) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_removed_lines`` and ``removed_lines`` per row.

    Two lines match if, after trimming whitespace, the Jaccard similarity of their character
    shingles is at least ``rule.threshold``. Each connected component keeps its earliest line from
    the document with the lowest id. ``removed_lines`` lists the zero-based index of each removed
    line, along with the document and line kept in its place.

    Blank lines are always kept, and long lines are not truncated for comparison. Rows with a null
    text or id are unchanged. Rows with the same id and text count as one document and get the same
    result. Other columns are ignored, and empty input returns no rows.
    """
    return _join_deduplicated_text(select_texts(docs), rule).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_lines",
    )


def drop_duplicate_lines(
    docs: DataFrame, rule: Similarity = LINE_SIMILARITY
) -> DataFrame:
    """Replace ``text`` with the output of ``deduplicate_lines``, preserving all other columns.

    A document is dropped if it had lines removed and no non-blank lines remain.
    """
    is_emptied = (size("removed_lines") > 0) & ~_is_non_blank(col("text"))
    return replace_text(
        _join_deduplicated_text(docs, rule).filter(~is_emptied), col("text")
    )


def _join_deduplicated_text(docs: DataFrame, rule: Similarity) -> DataFrame:
    lines_df = (
        select_keyed_documents(docs)
        .select(
            *DOCUMENT_KEY, posexplode_outer(split("text", "\n")).alias("line", "text")
        )
        .filter(_is_non_blank(col("text")))
    )
    removed_line = struct(
        "line",
        col("first.doc_id").alias("kept_doc_id"),
        col("first.line").alias("kept_line"),
    )
    removed_lines_df = materialize_to_scratch(
        cluster_by_similarity(lines_df, rule)
        .filter(struct(*DOCUMENT_KEY, "line") != col("first"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set(removed_line)).alias("removed_lines"))
    )

    joined_df = join_document_results(docs, removed_lines_df)
    is_unchanged = col("removed_lines").isNull()
    joined_df = with_pushdown_barrier(
        joined_df, {"lines": when(~is_unchanged, split(row_text(), "\n"))}
    )
    kept_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines.line"
    )
    deduplicated_text = array_join(
        transform(kept_indices, lambda index: get("lines", index)), "\n"
    )
    joined_df = with_pushdown_barrier(
        joined_df, {"text": when(is_unchanged, row_text()).otherwise(deduplicated_text)}
    )
    return joined_df.withColumn("removed_lines", coalesce("removed_lines", array()))


def _is_non_blank(text: Column) -> Column:
    # The first-character check almost always short-circuits, which avoids decoding for the regex.
    return (F.ascii(text) > ord(" ")) | text.rlike(r"\S")
