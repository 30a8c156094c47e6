"""Near-duplicate detection using a self-join on the Jaccard similarity of word n-grams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from policybook.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_documents,
    select_texts,
    join_document_results,
)
from policybook.llm.minhash import Similarity
from policybook.llm.similarity import cluster_by_similarity
from policybook.llm.tasks import materialize_to_scratch
from policybook.operators.frames import first_per_key


def jaccard_join(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` for each row.

    Two rows match if the exact Jaccard similarity of their full texts is at least
    ``rule.threshold`` (by default 0.8 on word 5-grams). ``n_links`` counts a row's matches,
    including exact duplicates. Each connected component forms a cluster, whose ``class_id`` is its
    lowest ``doc_id``.

    A text with fewer than n words is a single n-gram, so all blank texts form one cluster. A row
    with a null text or id has no matches and is a singleton cluster. Repeated rows count as exact
    duplicates, other columns are ignored, and empty input returns no rows.
    """
    clusters_df = materialize_to_scratch(
        cluster_by_similarity(
            select_keyed_documents(docs), rule, count_links=True
        ).distinct()
    )
    return join_document_results(select_texts(docs), clusters_df).select(
        "doc_id",
        coalesce("first.doc_id", "doc_id").alias("class_id"),
        coalesce("links", lit(0)).alias("n_links"),
        coalesce("size", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Keep the row with the lowest id in each ``jaccard_join`` cluster, preserving all columns.

    If several rows share that id and text, only one is kept. Rows with a null text or id are kept.
    """
    is_canonical = struct(*DOCUMENT_KEY) == col("first")
    duplicates_df = materialize_to_scratch(
        cluster_by_similarity(select_keyed_documents(docs), rule)
        .groupBy(*DOCUMENT_KEY, is_canonical.alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    deduplicated_df = join_document_results(docs, duplicates_df, "left_anti")
    repeated_canonical_df = duplicates_df.filter("is_first")
    if not repeated_canonical_df.isEmpty():
        repeated_rows_df = join_document_results(
            docs, repeated_canonical_df, "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            first_per_key(repeated_rows_df, DOCUMENT_KEY, [xxhash64(to_json("row"))])
        )
    return deduplicated_df.select("row.*")
