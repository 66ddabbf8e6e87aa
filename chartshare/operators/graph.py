"""Connected families of catalog ids.

Recordings, products, releases and albums that share links form families; each id is
labelled with the smallest id of its family.  The labelling alternates the
"large-star" and "small-star" steps of Kiveris et al., *Connected Components in
MapReduce and Beyond* (SoCC 2014): both are one ``groupBy`` and one join over the edge
list, and together they converge in O(log^2 n) rounds.  Each round's edge list is
checkpointed to the shared folder, so a lost executor recomputes one round, not the
whole history, and the plan stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges as distinct (lo, hi) pairs with lo < hi."""
    return pairs.select(
        F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")
    ).where(F.col("lo") != F.col("hi")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest id of its neighbourhood."""
    smallest = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
    linked = edges.join(smallest, edges["lo"] == smallest["node"], "left")
    return _canonical(linked.select(F.col("hi").alias("a"), F.coalesce("m", "lo").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of those neighbours."""
    smallest = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
    linked = edges.join(smallest, edges["hi"] == smallest["node"])
    lower = linked.select(F.col("lo").alias("a"), F.col("m").alias("b"))
    self_edges = smallest.select(F.col("node").alias("a"), F.col("m").alias("b"))
    return _canonical(lower.unionByName(self_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a family root (never a 'hi') to a member of exactly one root."""
    hi_counts = edges.groupBy("hi").agg(F.count(F.lit(1)).alias("n"))
    multi = hi_counts.where(F.col("n") > 1).select(F.col("hi").alias("node"))
    centre_is_member = edges.select(F.col("lo").alias("node")).join(
        edges.select(F.col("hi").alias("node")), "node", "left_semi"
    )
    return multi.unionByName(centre_is_member).isEmpty()


def connected_components(pairs: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every id of an undirected edge list (columns ``a``, ``b``) with its component.

    Returns (id, component, size) where component is the smallest id of the component.
    """
    nodes = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    edges = _canonical(pairs).checkpoint()
    for _ in range(max_rounds):
        edges = _small_star(_large_star(edges)).checkpoint()
        if _is_star_forest(edges):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    members = edges.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    labelled = nodes.join(members, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("id", "component", "size")


def catalog_components(links: DataFrame) -> DataFrame:
    """Connected families of catalog ids; every link row is an undirected edge whatever its type."""
    pairs = links.select(F.col("from_id").alias("a"), F.col("to_id").alias("b"))
    return connected_components(pairs)
