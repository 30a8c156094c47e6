"""Approximate cosine nearest-neighbour search with 1-bit quantisation (Gao and Long, SIGMOD 2024).

Each unit vector's residual from the centroid is randomly rotated and quantised to its sign bits.
Those bits and three scalars give an unbiased inner product estimate with a known error bound. A
vector is reranked exactly only if its upper bound reaches the query's current top scores.

Queries and vectors are both hash-partitioned into blocks, and each task searches one pair of
blocks. This avoids broadcasting either side and keeps partitioning independent of how the vectors
are distributed.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)

from policybook.llm.arrays import to_arrow_binary, arrow_to_bytes
from policybook.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    materialize_to_scratch,
)

BLOCK_BYTES = 8 << 20
MIN_CODE_BITS = 256
QUERY_BITS = 4
_PAIR_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class Quantiser:
    """One-bit vector quantiser defined by a centroid and a seeded random rotation."""

    centroid: np.ndarray
    bits: int
    seed: int

    def rotated_offsets(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centroid) @ _random_rotation_matrix(
            len(self.centroid), self.bits, self.seed
        )

    def encode(self, unit_vectors: np.ndarray) -> Columns:
        """Return each vector's binary ``code`` and its inner product correction factors."""
        rotated = self.rotated_offsets(unit_vectors)
        norms = np.linalg.norm(rotated, axis=1)
        # Cosine similarity between each residual and the hypercube vertex it is quantised to.
        alignment = np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)
        alignment = np.divide(
            alignment, norms, out=np.ones(len(unit_vectors)), where=norms > 0
        )
        tangent = np.sqrt(np.maximum(1 - alignment**2, 0)) / alignment
        codes = np.packbits(rotated > 0, axis=1)
        return {
            "code": to_arrow_binary(
                codes.ravel(), np.arange(len(unit_vectors) + 1) * codes.shape[1]
            ),
            "scale": norms / (alignment * math.sqrt(self.bits)),
            "error": norms * tangent / math.sqrt(self.bits - 1),
            "along_centroid": (unit_vectors - self.centroid) @ self.centroid,
        }

    def estimate(
        self, queries: np.ndarray, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated cosine and standard error for each unit query and encoded row."""
        rotated = self.rotated_offsets(queries)
        min_value = rotated.min(axis=1, keepdims=True)
        step = (rotated.max(axis=1, keepdims=True) - min_value) / (2**QUERY_BITS - 1)
        levels = np.rint((rotated - min_value) / np.where(step > 0, step, 1)).astype(
            np.uint8
        )
        dequantised = min_value + step * levels

        codes = (
            arrow_to_bytes(rows["code"])[0]
            .view(np.uint64)
            .reshape(len(rows), -1)
            .T.copy()
        )
        level_dots = np.zeros((len(queries), len(rows)), np.int32)
        for bit in reversed(range(QUERY_BITS)):
            bit_plane = np.packbits((levels >> bit) & 1, axis=1).view(np.uint64)
            level_dots <<= 1
            for query_word, code_word in zip(bit_plane.T, codes):
                level_dots += np.bitwise_count(query_word[:, None] & code_word)
        binary_dots = step * level_dots + min_value * np.bitwise_count(codes).sum(
            axis=0
        )
        signed_dots = 2 * binary_dots - dequantised.sum(axis=1, keepdims=True)

        scale, error, along_centroid = (
            rows[c].to_numpy() for c in ("scale", "error", "along_centroid")
        )
        code_error = np.linalg.norm(rotated, axis=1, keepdims=True) * error
        query_error = (
            np.linalg.norm(dequantised - rotated, axis=1, keepdims=True) * scale
        )
        cosines = (
            signed_dots * scale + along_centroid + (queries @ self.centroid)[:, None]
        )
        return cosines, np.sqrt(code_error**2 + query_error**2)


@dataclass(frozen=True)
class BitIndex:
    """A materialized index of ``size`` vectors and their binary codes."""

    rows: DataFrame
    size: int
    quantiser: Quantiser


def build_index(vectors: DataFrame, seed: int = 0) -> BitIndex:
    """Build a quantised index from ``vec_id`` and ``embedding``. Other columns are ignored.

    A row is skipped if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts_df = valid_df.groupBy(
        F.size("embedding").alias("dimension")
    ).count()
    most_common = dimension_counts_df.orderBy(desc("count"), "dimension").first()
    dimension, num_vectors = most_common or (1, 0)
    valid_df = valid_df.filter(F.size("embedding") == dimension)

    def sum_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "axis": np.arange(dimension),
            "total": _l2_normalize(batch["embedding"]).sum(axis=0),
        }

    partial_sums_df = map_partitions(
        valid_df, lambda batches: map(sum_batch, batches), "axis long, total double"
    )
    centroid = np.zeros(dimension)
    for axis, total in partial_sums_df.groupBy("axis").sum("total").collect():
        # Round so that the codes do not depend on floating-point summation order across tasks.
        centroid[axis] = round(total / num_vectors, 6)
    quantiser = Quantiser(
        centroid, max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64)), seed
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codes = quantiser.encode(_l2_normalize(batch["embedding"]))
        return {"vec_id": batch["vec_id"], "embedding": batch["embedding"], **codes}

    scalar_fields = "scale double, error double, along_centroid double"
    schema = f"{valid_df.schema.toNullable().toDDL()}, code binary, {scalar_fields}"
    encoded_df = map_partitions(
        valid_df, lambda batches: map(encode_batch, batches), schema
    )
    return BitIndex(materialize_to_scratch(encoded_df), num_vectors, quantiser)


def search(
    index: BitIndex, queries: DataFrame, k: int = 5, confidence: float = 3.5
) -> DataFrame:
    """Return the top ``k`` neighbours per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1. The score is the exact cosine similarity in double precision, and ties go to
    the lower id. Rows with the query's own id are excluded. ``confidence`` is the width of the
    error bound in standard errors; at worst, the default misses about one true neighbour in
    several thousand.

    Queries that would be invalid for indexing return no rows. Indexed rows with the same id are
    separate candidates, and queries with the same id are ranked together.
    """
    quantiser = index.quantiser
    queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == len(quantiser.centroid)
    )
    rows_per_block = max(1, BLOCK_BYTES // (8 * len(quantiser.centroid)))
    num_row_blocks = max(1, math.ceil(index.size / rows_per_block))
    num_query_blocks = max(1, math.ceil(queries.count() / rows_per_block))
    index_df = index.rows.withColumn("row_block", _hash_block_id(num_row_blocks))
    queries = queries.withColumn("query_block", _hash_block_id(num_query_blocks))
    tiles_df = index_df.withColumn(
        "query_block", _explode_block_ids(num_query_blocks)
    ).unionByName(
        queries.withColumn("row_block", _explode_block_ids(num_row_blocks)),
        allowMissingColumns=True,
    )
    candidates_df = map_groups(
        tiles_df,
        ["query_block", "row_block"],
        lambda tile: _search_tile(tile, quantiser, k, confidence),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k)


def _search_tile(
    tile: pa.RecordBatch, quantiser: Quantiser, k: int, confidence: float
) -> Columns:
    queries = tile.filter(pc.is_null(tile["code"]))
    rows = tile.filter(pc.is_valid(tile["code"]))
    results = {"query_id": [], "vec_id": [], "score": []}
    if not len(queries) or not len(rows):
        return results
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _l2_normalize(queries["embedding"])
    row_ids = rows["vec_id"].to_numpy()
    row_vectors = _l2_normalize(rows["embedding"])

    batch_size = max(1, _PAIR_BATCH_SIZE // len(rows))
    for start in range(0, len(queries), batch_size):
        batch_slice = slice(start, start + batch_size)
        estimates, errors = quantiser.estimate(query_vectors[batch_slice], rows)
        upper_bounds = estimates + confidence * errors + 1e-9
        for query_id, query, bounds in zip(
            query_ids[batch_slice], query_vectors[batch_slice], upper_bounds
        ):
            candidates = np.flatnonzero(row_ids != query_id)
            reranked, scores = _rerank(
                query, row_vectors, candidates, bounds[candidates], k
            )
            top_k = np.lexsort((row_ids[reranked], -scores))[:k]
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += row_ids[reranked[top_k]].tolist()
            results["score"] += scores[top_k].tolist()
    return results


def _rerank(
    query: np.ndarray,
    unit_vectors: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidates whose upper bound can reach the top ``k``, and their exact scores."""

    def compute_exact_scores(indices: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this gives identical vectors bitwise-identical scores.
        return (unit_vectors[indices] * query).sum(axis=1)

    if len(candidates) > 2 * k:
        shortlist = candidates[np.argpartition(upper_bounds, -2 * k)[-2 * k :]]
        scores = compute_exact_scores(shortlist)
        kth_score = np.partition(scores, -k)[-k]
        candidates = np.union1d(
            candidates[upper_bounds >= kth_score], shortlist[scores >= kth_score]
        )
    return candidates, compute_exact_scores(candidates)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_non_zero = exists("embedding", lambda value: value != 0)
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_finite & is_non_zero)


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scale by a power of two first: it is exact and avoids overflow or underflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(F.hash("vec_id", "embedding"), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


@cache
def _random_rotation_matrix(dimension: int, bits: int, seed: int) -> np.ndarray:
    """Return the leading rows of a random orthogonal matrix, for rotating zero-padded vectors."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimension)))[
        0
    ].T
