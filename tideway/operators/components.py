"""Connected components of a large, possibly skewed graph, as DataFrame rounds.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
few aggregations and equi-joins over the edge list, and the number of rounds
grows with log(n)^2, not with the graph's diameter. A hub node (a shared
device linked to thousands of accounts) is handled by the aggregations'
map-side combining and by adaptive skew-join splitting; no group is ever
collected into one task. The edge list is checkpointed every round, into the
session's checkpoint folder, to keep plans and lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.session import checkpoint_dir


def _canonical(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).where(F.col("lo") != F.col("hi")).distinct()


def _both(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both(edges)
    m = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("mv", "u").alias("m"))
    return _canonical(both.where(F.col("v") > F.col("u")).join(m, "u"), "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    lower = _both(edges).where(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    centres = m.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return _canonical(spokes.unionByName(centres), "x", "y")


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge lists, whatever their order: the number of edges and two combined 64-bit hashes."""
    return tuple(edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("lo", "hi")), F.bit_xor(F.xxhash64("hi", F.lit(1), "lo"))
    ).first())


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Map every node that has an edge to the least node of its component.

    Returns (node, root). The caller adds isolated nodes (their own root).
    Runs until a round changes nothing, which the edges' count and combined
    hashes tell.
    """
    checkpoint_dir(edges.sparkSession)
    e = _canonical(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")), "a", "b").checkpoint()
    before, now = None, _fingerprint(e)
    while now[0] and now != before:
        e = _small_star(_large_star(e)).checkpoint()
        before, now = now, _fingerprint(e)
    # converged edge lists are stars: (root, member)
    members = e.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return members.unionByName(roots)


def label_components(nodes: DataFrame, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, root) for every node of `nodes` (column `node`), isolated nodes as their own root."""
    roots = component_roots(edges, src, dst)
    return nodes.select("node").distinct().join(roots, "node", "left").withColumn(
        "root", F.coalesce(F.col("root"), F.col("node"))
    )
