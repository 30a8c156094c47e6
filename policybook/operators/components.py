"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from policybook.operators.frames import explode_records
from policybook.operators.joins import skew_safe_join
from policybook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with a representative of its ``component``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    contracts the edges onto those representatives. The hash is reseeded each time, so the graph
    shrinks by a constant fraction regardless of topology, and even a long chain takes O(log n)
    iterations. Nodes with only self-loops are omitted.
    """
    edges = materialize(_normalize_edges(edges.toDF("low", "high")))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = materialize(_assign_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = skew_safe_join(
            edges, mapping.toDF("low", "new_low"), "low", "inner"
        )
        contracted = skew_safe_join(
            contracted, mapping.toDF("high", "new_high"), "high", "inner", like=edges
        )
        edges = materialize(
            _normalize_edges(
                contracted.select("new_low", "new_high").toDF("low", "high")
            )
        )

    if not mappings:
        return edges.toDF("node", "component")
    # Compose the mappings in reverse, starting from the last and smallest. A node with no later
    # mapping keeps its current representative.
    components = mappings.pop()
    while mappings:
        mapping = mappings.pop()
        components = skew_safe_join(
            mapping, components.toDF("component", "final"), "component"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    low, high = col("low"), col("high")
    min_hash_endpoint = when(xxhash64(lit(seed), low) < xxhash64(lit(seed), high), low)
    candidates = explode_records(
        {"node": endpoint, "to": min_hash_endpoint.otherwise(high)}
        for endpoint in (low, high)
    )
    representative = min_by("to", xxhash64(lit(seed), "to"))
    return (
        edges.select(candidates).groupBy("node").agg(representative.alias("component"))
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("low") != col("high"))
        .select(
            least("low", "high").alias("low"), greatest("low", "high").alias("high")
        )
        .distinct()
    )
