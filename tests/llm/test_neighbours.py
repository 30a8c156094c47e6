"""Test nearest-neighbour search with binary quantisation against exact search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from policybook.llm import neighbours
from policybook.llm.neighbours import Quantiser, build_index, search
from policybook.llm.queries import nearest_embeddings
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    rows = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def recall(results: list[tuple], vectors: np.ndarray, query_ids: range) -> float:
    cosines = units(vectors) @ units(vectors).T
    assert all(
        score == pytest.approx(cosines[q, v], abs=1e-12) for q, _, v, score in results
    )
    assert sorted(row[:2] for row in results) == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    np.fill_diagonal(cosines, -2)
    exact_pairs = {(q, v) for q in query_ids for v in np.argsort(-cosines[q])[:5]}
    return len(exact_pairs & {(q, v) for q, _, v, _ in results}) / len(exact_pairs)


def test_recall_on_sample(spark, sample):
    embeddings = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    results = collect_rows(nearest_embeddings(spark, sample))
    assert recall(results, vectors, range(0, len(vectors), 50)) >= 0.98


def test_recall_with_nonzero_mean_and_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 8 * 300 * 200)
    vectors = np.random.default_rng(0).normal(2, 1, (1_000, 300))
    df = table(spark, enumerate(vectors))
    results = collect_rows(search(build_index(df), df.filter("vec_id % 4 = 0")))
    assert recall(results, vectors, range(0, 1_000, 4)) >= 0.99


def test_estimates_are_unbiased_and_error_bounds_allow_pruning():
    vectors = units(np.random.default_rng(1).normal(0.3, 1, (4_000, 64)))
    quantiser = Quantiser(vectors.mean(axis=0), bits=256, seed=0)
    estimates, errors = quantiser.estimate(
        vectors[:50], pa.record_batch(quantiser.encode(vectors))
    )
    cosines = vectors[:50] @ vectors.T
    assert abs((estimates - cosines).mean()) < 0.002
    assert (cosines > estimates + 3.5 * errors).mean() < 0.0005
    assert (estimates + 3.5 * errors >= np.sort(cosines)[:, [-6]]).mean() < 0.1


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 0, 0],
    ]
    valid_rows = [(0, [1, 0]), (3, [2, 0]), (2, [1e300, 0]), (5, [-1e-300, 0])] + [
        (4, [0, 1])
    ] * 2
    rows = [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
    rows = with_conflicting_columns(table(spark, rows))
    results = search(build_index(rows), rows.filter("vec_id = 0 OR vec_id >= 10"), k=9)
    expected_ranking = [(2, 1.0), (3, 1.0), (4, 0.0), (4, 0.0), (5, -1.0)]
    assert_same_rows(
        results, [(0, rank, *hit) for rank, hit in enumerate(expected_ranking, 1)]
    )


def test_returns_smallest_ids_among_identical_vectors(spark):
    df = table(spark, [(n, [0.3, 0.1, 0.7]) for n in range(500)])
    results = search(build_index(df), df.filter("vec_id = 2"))
    assert sorted(collect_rows(results, "rank", "vec_id")) == list(
        enumerate([0, 1, 3, 4, 5], 1)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        collect_rows(search(build_index(table(spark, rows)), table(spark, rows))) == []
    )
