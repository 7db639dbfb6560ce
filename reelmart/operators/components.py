"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
pass merges nodes into a nearby node of low random rank. The graph shrinks by a constant factor
on average, so even a long chain takes a logarithmic number of progressively cheaper passes. All
joins are salted to handle skew, since one hub or component may span much of the graph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import join_by_salt_bucket
from reelmart.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of undirected edges ``a``-``b`` to its ``component`` representative."""
    mappings = []
    edges = materialize(edges.select("a", "b").distinct(), "edges")
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_find_merge_targets(edges, seed=len(mappings)), "merges")
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = components.toDF("component", "_merged_into")
        components = join_by_salt_bucket(
            mapping, resolved, "component", "node", "left"
        ).select("node", F.coalesce("_merged_into", "component").alias("component"))
    return components


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbor or that neighbor's lowest, whichever is lower.

    The second hop lets a hub and all its spokes merge in a single pass.
    """

    def rank_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("name"),
        )

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbors = symmetric_edges.groupBy("node").agg(
        F.min(rank_node("neighbour")).alias("first_hop")
    )
    hops = min_neighbors.withColumn("via", F.col("first_hop.name"))
    hops = join_by_salt_bucket(
        hops, min_neighbors.toDF("via", "next_hop"), "via", spread_by="node"
    )
    return hops.select(
        "node", F.least("first_hop", "next_hop")["name"].alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint, other in ("ab", "ba"):
        edges = join_by_salt_bucket(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint, spread_by=other
        )
    cross_edges = edges.filter("new_a <> new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
