"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every vertex into the lowest-hash vertex among itself and its neighbours. This shrinks any graph,
including long chains, by a constant factor, so the number of iterations is logarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.draws import RowRandomGenerator
from tallyward.operators.skew import fits_broadcast, lookup_join
from tallyward.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``vertex`` that has a neighbour, given edges in columns ``a`` and ``b``.

    The component ID is one of the component's vertices; which one is unspecified.
    """
    mappings = []
    edges = stage(_simplify_edges(edges), "edges")
    while not edges.isEmpty():
        mappings.append(
            stage(_merge_with_neighbour(edges, seed=len(mappings)), "merges")
        )
        edges = stage(_simplify_edges(_relabel_edges(edges, mappings[-1])), "edges")

    components = (mappings.pop() if mappings else edges).toDF("vertex", "component")
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping,
            components.toDF("into", "component"),
            "into",
            "left",
            row_id="vertex",
        )
        components = stage(
            joined.select("vertex", F.coalesce("component", "into").alias("component")),
            "components",
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _merge_with_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            RowRandomGenerator(seed, endpoint).bits("lot").alias("lot"),
            F.col(endpoint).alias("into"),
        )
        for endpoint in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("vertex"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("vertex").agg(F.min("offer")["into"].alias("into"))


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both endpoints to their merged vertices. Edges of high-degree vertices are salted by the other endpoint."""
    partially_relabelled = lookup_join(
        edges, mapping.toDF("a", "new_a"), "a", row_id="b"
    ).select("new_a", "b")
    if not fits_broadcast(mapping):
        partially_relabelled = stage(partially_relabelled.distinct(), "edges")
    relabelled = lookup_join(
        partially_relabelled, mapping.toDF("b", "new_b"), "b", row_id="new_a"
    )
    return relabelled.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
