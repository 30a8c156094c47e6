"""Compute connected components using distributed union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, count, xxhash64

from policybook.llm.tasks import Columns, map_partitions, materialize_to_scratch
from policybook.operators.joins import skew_safe_join


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` must have two columns of the same orderable type. Each task runs union-find on its
    partition and keeps only a pointer from each node to its local root. Then, until convergence,
    pointers jump to their grandparent and are repartitioned by source node to be merged again.
    The edge count never grows, path lengths halve with each iteration, and pointers are never
    grouped by their target, so large components do not cause partition skew.
    """
    forest, checksum = _union_within_partitions(edges.toDF("node", "parent").dropna())
    prev_checksum = None
    while checksum != prev_checksum and checksum.pointers:
        min_parents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        compressed = skew_safe_join(forest, min_parents, "parent").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        prev_checksum, (forest, checksum) = checksum, _union_within_partitions(
            compressed.repartition("node")
        )
    return forest.toDF("node", "root")


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node in the component of each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _union_within_partitions(edges: DataFrame) -> tuple[DataFrame, Row]:
    """Run union-find per partition and return the materialized root pointers and their checksum."""

    def union_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if batches := list(batches):
            endpoints = pa.concat_arrays(
                [batch[side] for side in (0, 1) for batch in batches]
            )
            nodes = pc.unique(endpoints).sort()
            roots = find_local_roots(
                len(nodes), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield {
                "node": nodes.take(non_roots),
                "parent": nodes.take(roots[non_roots]),
            }

    node_type = edges.schema["node"].dataType.simpleString()
    forest = materialize_to_scratch(
        map_partitions(edges, union_partition, f"node {node_type}, parent {node_type}")
    )
    checksum = forest.agg(
        count("*").alias("pointers"), bit_xor(xxhash64("node", "parent"))
    )
    return forest, checksum.first()
