"""Test the Jaccard join and its building blocks against an exact all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from policybook.llm import similarity
from policybook.llm.minhash import CharacterShingles, Similarity, WordShingles
from policybook.llm.near_duplicates import drop_near_duplicates, jaccard_join
from policybook.llm.queries import near_duplicate_classes
from policybook.llm.union_find import find_roots
from policybook.operators.frames import constant_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    replace_random_words,
    find_connected_components,
    links_by_comparing_all_pairs,
    links_by_counting_overlaps,
    make_edge_case_corpus,
    generate_text,
    load_sample_texts,
    shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def make_near_duplicate_texts() -> list[str]:
    """Generate shuffled texts with varying degrees of similarity.

    Includes variants of one text on both sides of the threshold, a chain of successive edits,
    exact duplicates, texts with a shared prefix and unrelated texts.
    """
    variants = [
        replace_random_words(generate_text(1, 150), seed, seed % 5)
        for seed in range(120)
    ]
    chain = [generate_text(2, 80)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed))
    prefixed_texts = [
        f"{generate_text(3, 60)} {generate_text(100 + n, 5 + n % 20)}"
        for n in range(40)
    ]
    texts = [
        *variants,
        *chain,
        *chain[:5],
        *prefixed_texts,
        *(generate_text(200 + n, n % 9) for n in range(30)),
    ]
    return random.Random(0).sample(texts, len(texts))


def test_clusters_and_links_match_brute_force(large, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 16)
    texts = make_near_duplicate_texts()
    links = links_by_comparing_all_pairs([shingles(text.split()) for text in texts])
    component_ids = find_connected_components(links)
    expected = [
        (n, c, len(links[n]), component_ids.count(c))
        for n, c in enumerate(component_ids)
    ]
    assert_same_rows(jaccard_join(make_corpus(large, enumerate(texts))), expected)


def test_clusters_and_links_match_exact_search_on_sample(spark, sample):
    ids, texts = zip(*load_sample_texts(sample).items())
    links = links_by_counting_overlaps(
        [shingles(text.encode().split()) for text in texts]
    )
    component_ids = find_connected_components(links)
    expected = [
        (ids[n], ids[c], len(links[n]), component_ids.count(c))
        for n, c in enumerate(component_ids)
    ]
    assert any(links)
    assert_same_rows(near_duplicate_classes(spark, sample), expected)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    results = []
    original_verify = similarity._verify_visits

    def spy(*args):
        results.append(original_verify(*args))
        return results[-1]

    monkeypatch.setattr(similarity, "_verify_visits", spy)
    texts = [f"{generate_text(1, 60)} {number}" for number in range(3_000)]
    joined_df = jaccard_join(make_corpus(spark, enumerate(texts)))
    assert collect_rows(joined_df.select("class_id", "n_links").distinct()) == [
        (0, 2_999)
    ]
    assert results[0].isEmpty()


def test_links_pair_exactly_at_threshold(spark):
    words = generate_text(1, 14).split()
    texts = [" ".join(words[:length]) for length in (14, 12, 10)]
    assert_same_rows(
        jaccard_join(make_corpus(spark, enumerate(texts))),
        [(0, 0, 1, 2), (1, 0, 1, 2), (2, 2, 0, 1)],
    )


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_corpus(
            spark, [*EDGE_CASE_ROWS, (6, replace_random_words(LONG_TEXT, 0, 500))]
        )
    )
    linked = [(2, 2), (3, 2), (4, 4), (6, 4), (5, 5), (5, 5)]
    singleton_ids = [1, 5, None, None, -(2**63)]
    expected = [(*pair, 1, 2) for pair in linked] + [
        (n, n, 0, 1) for n in singleton_ids
    ]
    assert_same_rows(jaccard_join(docs), expected)


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    deduped_df = drop_near_duplicates(make_edge_case_corpus(spark))
    assert deduped_df.dtypes == make_edge_case_corpus(spark).dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"), set(EDGE_CASE_ROWS) - {EDGE_CASE_ROWS[2]}
    )


@pytest.mark.parametrize("operator", [jaccard_join, drop_near_duplicates])
def test_empty_input(spark, operator):
    assert operator(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(("recall", "banding"), [(0.99, (20, 7)), (0.999, (23, 6))])
def test_maximises_rows_per_band_for_target_recall(recall, banding):
    config = Similarity(recall=recall)
    assert (config.bands, config.rows) == banding
    assert 1 - (1 - 0.8**config.rows) ** config.bands >= recall


@pytest.mark.parametrize("shingler", [WordShingles(), CharacterShingles()])
def test_pairs_at_threshold_collide_at_expected_rate(shingler):
    def truncate(text: str, length: int) -> str:
        return (
            " ".join(text.split()[:length])
            if shingler == WordShingles()
            else text[:length]
        )

    config = Similarity(shingler, recall=0.99)
    texts = [generate_text(seed, 54) for seed in range(3_000)]
    longer, shorter = (
        config.band_hashes(pa.array([truncate(t, n) for t in texts])) for n in (54, 44)
    )
    assert (longer == shorter).mean() == pytest.approx(0.8**config.rows, rel=0.05)
    assert (longer == shorter).any(axis=1).mean() > 0.985
    assert len(np.unique(longer)) == longer.size


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError):
        Similarity(threshold=0.01)


def test_union_find_merges_chain_and_star_graphs_across_partitions(large):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((1_999, n) for n in range(1_000, 2_000)),
        (7_000, None),
    ]
    edges = constant_table(
        large, random.Random(2).sample(edges, len(edges)), ["a", "b"]
    )
    components_df = find_roots(edges).groupBy("root").agg(count("*"), F.max("node"))
    assert_same_rows(components_df, [(0, 399, 399), (1_000, 999, 1_999)])
