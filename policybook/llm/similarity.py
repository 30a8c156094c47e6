"""Cluster similar texts using MinHash LSH banding, exact verification, and union-find.

Documents, paragraphs and lines all go through the same steps:

1. Texts that share a band hash with a different text are *candidates*, unless their sketches show
   that the collision is a false positive. Exact duplicates count as one text.
2. Candidates are grouped by the minimum key in any of their buckets, and each is compared with its
   group's *pivot*. Those close to the pivot form a *core*, within which all links are known without
   further comparisons. The rest form a *rim*. Each core or rim is a *cell*.
3. Every remaining candidate pair in a bucket is verified by sending one text, the *visitor*, to the
   other's cell, the *host*. A cell's own texts (*residents*) and its visitors are split into
   blocks, and each *tile* compares one resident block with one visitor block.

Candidate pairs are never materialized, and no size caps are applied. A group of near-duplicates
takes linear time. Only texts that collide but are not close to their pivot take quadratic time,
and that work is distributed over as many tasks as needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from policybook.llm.banding import SKETCH_COLUMNS, find_candidate_buckets
from policybook.llm.minhash import Similarity
from policybook.llm.tasks import (
    Columns,
    map_partitions,
    materialize_to_scratch,
    make_text_udf,
    iter_text_slices,
)
from policybook.llm.union_find import find_roots, find_local_roots
from policybook.operators.joins import skew_safe_join

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 512
_SMALL_TILE_MAX_ROWS = 4


def cluster_by_similarity(
    df: DataFrame, rule: Similarity, count_links: bool = False
) -> DataFrame:
    """Cluster rows into connected components by similarity of ``text``, which must be non-null.

    The other columns of ``df`` identify and order the rows. They are returned for each row in a
    cluster of two or more, along with ``first``, the cluster's minimum row as a struct, and the
    cluster ``size``. With ``count_links``, ``links`` is the number of other rows each is linked to.
    """
    id_columns = [name for name in df.columns if name != "text"]
    # The 128-bit digest identifies the text. The shorter key is only used for routing, so a key
    # collision can cost an extra comparison but cannot create a false link.
    df = df.withColumns({"key": xxhash64("text"), "digest": unhex(md5("text"))})
    row_hashes = materialize_to_scratch(df.drop("text"))
    cells = _assign_cells(_candidates(df, row_hashes, rule), rule, count_links)
    verified = materialize_to_scratch(_verify_visits(cells, rule))

    cores = cells.filter(~col("cell.rim"))
    edges = cores.select("digest", "pivot").union(verified.select("digest", "root"))
    roots = find_roots(edges).toDF("digest", "root")
    root = coalesce("root", "digest").alias("root")
    labelled = materialize_to_scratch(
        skew_safe_join(row_hashes, roots, "digest").select(*id_columns, "digest", root)
    )
    clusters = (
        labelled.groupBy("root")
        .agg(F.min(struct(*id_columns)).alias("first"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    members = skew_safe_join(labelled, clusters, "root", "inner")
    if not count_links:
        return members.select(*id_columns, "first", "size")
    members = skew_safe_join(
        members, _compute_link_counts(cells, verified), "digest", like=labelled
    )
    link_count = coalesce("links", col("size") - 1)
    return members.select(*id_columns, "first", "size", link_count.alias("links"))


def _candidates(df: DataFrame, row_hashes: DataFrame, rule: Similarity) -> DataFrame:
    """Return each distinct colliding text with ``copies``, ``buckets``, ``leader`` and sketch."""
    texts = df.select("key", "text")
    collisions = find_candidate_buckets(texts, rule, row_hashes.count())
    leaders = collisions.groupBy("bucket").agg(F.min("key").alias("leader"))
    candidate_keys = (
        skew_safe_join(collisions, leaders, "bucket", "inner")
        .groupBy("key", *SKETCH_COLUMNS)
        .agg(F.min("leader").alias("leader"), collect_set("bucket").alias("buckets"))
    )
    return materialize_to_scratch(
        skew_safe_join(texts, candidate_keys, "key", "inner", like=row_hashes)
        .groupBy(unhex(md5("text")).alias("digest"))
        .agg(
            count("*").alias("copies"),
            *[
                first(name).alias(name)
                for name in ("text", "leader", "buckets", *SKETCH_COLUMNS)
            ],
        )
    )


def _assign_cells(
    candidates: DataFrame, rule: Similarity, count_links: bool
) -> DataFrame:
    """Assign each candidate a ``cell`` and the digest of that cell's ``pivot``."""
    # Jaccard distance obeys the triangle inequality, so texts within half the allowed distance of
    # the pivot are all linked to each other. For clustering alone, a link to the pivot is enough.
    core_threshold = (1 + rule.threshold) / 2 if count_links else rule.threshold

    def is_far_from_pivot(texts: pa.Array, pivots: pa.Array) -> np.ndarray:
        is_far = pc.not_equal(texts, pivots).to_numpy(zero_copy_only=False)
        if is_far.any():
            is_far[is_far.copy()] = (
                rule.jaccard(texts.filter(is_far), pivots.filter(is_far))
                < core_threshold
            )
        return is_far

    # The most duplicated text is the most likely to be the original that the others derive from.
    most_duplicated = F.max(struct("copies", "digest", "text"))
    pivots = candidates.groupBy("leader").agg(most_duplicated.alias("pivot"))
    is_rim = make_text_udf(candidates.sparkSession, is_far_from_pivot, "boolean")(
        "text", "pivot.text"
    )
    return materialize_to_scratch(
        skew_safe_join(candidates, pivots, "leader", "inner").select(
            *["digest", "text", "copies", "buckets", *SKETCH_COLUMNS],
            struct("leader", is_rim.alias("rim")).alias("cell"),
            col("pivot.digest").alias("pivot"),
            greatest(octet_length("text") / BLOCK_BYTES, lit(1 / BLOCK_TEXTS)).alias(
                "load"
            ),
        )
    )


def _verify_visits(cells: DataFrame, rule: Similarity) -> DataFrame:
    """Return ``digest``, a connected ``root`` and a ``links`` count for texts with verified links."""
    # When two cells share a bucket, texts of the one that sorts later are sent to the other. Rim
    # cells are also compared with themselves.
    buckets = cells.select(
        "digest", "cell", "load", *SKETCH_COLUMNS, explode("buckets").alias("bucket")
    )
    hosts = buckets.groupBy("bucket", col("cell").alias("host")).agg(
        count("*").alias("count"),
        *[bit_and(name).alias(f"all_{name}") for name in SKETCH_COLUMNS],
        *[bit_or(name).alias(f"any_{name}") for name in SKETCH_COLUMNS],
    )
    # Lower bound on the Hamming distance from a text's sketch to any host sketch in the bucket.
    min_distance = sum(
        expr(f"bit_count(all_{c} & ~{c} | ~any_{c} & {c})") for c in SKETCH_COLUMNS
    )
    has_same_cell_pair = (col("host") == col("cell")) & (col("count") > 1)
    visits = materialize_to_scratch(
        skew_safe_join(buckets, hosts, "bucket", "inner")
        .filter((col("host") < col("cell")) | (has_same_cell_pair & col("cell.rim")))
        .filter(min_distance <= rule.sketch_tolerance)
        .select("digest", "host", "load")
        .distinct()
    )

    def count_blocks(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("host").agg(
            ceil(F.sum("load")).cast("int").alias(output_column)
        )

    residents = cells.withColumn("host", col("cell"))
    block_counts = materialize_to_scratch(
        count_blocks(residents, "blocks").join(count_blocks(visits, "shifts"), "host")
    )
    visitors = skew_safe_join(visits, block_counts, "host", "inner").join(
        cells.drop("load"), "digest"
    )
    tile_rows = _assign_tiles(
        skew_safe_join(residents, block_counts, "host", "inner"), resident=True
    ).union(_assign_tiles(visitors, resident=False))
    tiles = tile_rows.groupBy("host", "block", "shift").agg(
        collect_list("seat").alias("seats")
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            candidate_tiles = batch["seats"].filter(
                _prefilter_tiles(batch["seats"], rule)
            )
            if matches := [
                row
                for tile in candidate_tiles
                for row in _verify_tile(tile.values, rule)
            ]:
                yield dict(zip(("digest", "root", "links"), zip(*matches)))

    return map_partitions(
        tiles.select("seats"),
        verify_partition,
        "digest binary, root binary, links long",
    )


def _assign_tiles(texts: DataFrame, resident: bool) -> DataFrame:
    """Hash residents to a ``block`` or visitors to a ``shift``, replicating along the other axis."""

    def hashed_index(count_column: str) -> Column:
        return pmod(F.hash("digest"), count_column)

    def all_indices(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    in_own_cell = (col("host") == col("cell")).alias("at_home")
    tile_row = struct(
        "digest", "text", "copies", in_own_cell, lit(resident).alias("resident")
    )
    return texts.select(
        "host",
        (hashed_index if resident else all_indices)("blocks").alias("block"),
        (all_indices if resident else hashed_index)("shifts").alias("shift"),
        tile_row.alias("seat"),
    )


def _prefilter_tiles(tiles: pa.ListArray, rule: Similarity) -> np.ndarray:
    """Return a mask that is False for small tiles in which no visitor is linked to a resident.

    Most tiles hold two or three texts that collided by chance. Comparing pairs from many tiles in
    one batch is still exact, and much cheaper than building a similarity matrix per tile.
    """
    tile_rows = tiles.flatten()
    tile_ids = tiles.value_parent_indices().to_numpy()
    texts = tile_rows.field("text")
    is_resident = np.array(tile_rows.field("resident"))
    keep_mask = tiles.value_lengths().to_numpy() > _SMALL_TILE_MAX_ROWS
    for lag in range(1, _SMALL_TILE_MAX_ROWS):
        is_candidate_pair = (tile_ids[:-lag] == tile_ids[lag:]) & (
            is_resident[:-lag] != is_resident[lag:]
        )
        left = np.flatnonzero(is_candidate_pair & ~keep_mask[tile_ids[lag:]])
        pairs = {
            "tile": tile_ids[left],
            "one": texts.take(left),
            "other": texts.take(left + lag),
        }
        for batch in iter_text_slices([pa.record_batch(pairs)]):
            is_linked = rule.jaccard(batch["one"], batch["other"]) >= rule.threshold
            keep_mask[batch["tile"].to_numpy()[is_linked]] = True
    return keep_mask


def _verify_tile(
    tile_rows: pa.StructArray, rule: Similarity
) -> Iterator[tuple[bytes, bytes, int]]:
    digests = tile_rows.field("digest").to_numpy(zero_copy_only=False)
    in_own_cell, is_resident = (
        np.array(tile_rows.field(name)) for name in ("at_home", "resident")
    )
    unique_digests, first_indices, text_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )
    visitors = text_ids[~is_resident]
    residents = text_ids[is_resident]
    if len(unique_digests) < 2:
        return

    similarities = rule.jaccard_matrix(
        tile_rows.field("text").take(first_indices), visitors, residents
    )
    # Pairs within one rim cell are compared in both directions, so count only one direction.
    pair_mask = ~in_own_cell[~is_resident, None] | (visitors[:, None] < residents)
    left, right = np.nonzero(pair_mask & (similarities >= rule.threshold))
    left, right = visitors[left], residents[right]

    copies = tile_rows.field("copies").to_numpy()[first_indices]
    link_counts = np.bincount(np.append(left, right), copies[np.append(right, left)])
    roots = find_local_roots(len(unique_digests), left, right)
    for text_id in np.flatnonzero(link_counts):
        yield unique_digests[text_id], unique_digests[roots[text_id]], int(
            link_counts[text_id]
        )


def _compute_link_counts(cells: DataFrame, verified: DataFrame) -> DataFrame:
    """Count each candidate's links: exact duplicates, other core members and verified matches."""
    core_sizes = (
        cells.filter(~col("cell.rim"))
        .groupBy("cell")
        .agg(F.sum("copies").alias("in_core"))
    )
    implied_links = skew_safe_join(
        cells.select("digest", "cell", "copies"), core_sizes, "cell"
    ).select("digest", (coalesce("in_core", "copies") - 1).alias("links"))
    link_counts = implied_links.union(verified.select("digest", "links"))
    return link_counts.groupBy("digest").agg(F.sum("links").alias("links"))
