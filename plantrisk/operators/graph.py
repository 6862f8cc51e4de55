"""Connected components with alternating large-star and small-star rounds.

The algorithm of Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii ("Connected Components in
MapReduce and Beyond", 2014) rewires the edge list until every component is a star around its
smallest node; it needs O(log^2 n) rounds whatever the graph's diameter, where plain label
propagation needs as many rounds as the longest chain. Each step is one map-side combined ``min``
aggregate and one join on the edge list; the edge list is checkpointed to the session's shared
checkpoint folder every round, so lineage stays short and a lost executor replays one round only.
The loop runs until a round changes nothing, so the answer is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantrisk.session import checkpoint_root


def _undirected(df: DataFrame, x: str, y: str) -> DataFrame:
    """Edges as (a, b) with a < b, self-loops and repeats removed."""
    return (df.where(F.col(x) != F.col(y))
            .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node of its neighbourhood."""
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("m"))
    return _undirected(both.join(m, "u").where(F.col("v") > F.col("u")), "v", "m")


def _small_star(e: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    m = e.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
    linked = e.join(m, e["b"] == m["u"]).select(F.col("a").alias("x"), F.col("m").alias("y"))
    return _undirected(linked.unionByName(m.select(F.col("u").alias("x"), F.col("m").alias("y"))), "x", "y")


def _state(e: DataFrame) -> tuple:
    """The number of edges and two order-free digests of them; a round that changes nothing repeats it."""
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, root) for every node of the undirected graph ``edges(src, dst)`` (non-NULL, string
    or other orderable ids); ``root`` is the smallest node of the node's component."""
    checkpoint_root(edges.sparkSession)
    e = _undirected(edges.select(F.col(src).alias("s"), F.col(dst).alias("d")), "s", "d").checkpoint()
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    state = _state(e)
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        before, state = state, _state(e)
        if state == before:
            break
    # Converged: each component is a star around its smallest node.
    leaf_root = e.select(F.col("b").alias("node"), F.col("a").alias("root"))
    roots = leaf_root.groupBy("node").agg(F.min("root").alias("root"))
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce(F.col("root"), F.col("node")).alias("root"))


def bipartite_components(edges: DataFrame, left: str, right: str,
                         nodes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Label every left node with the smallest left node of its component.

    ``edges`` has columns ``left`` and ``right`` (non-NULL); ``nodes`` optionally lists left nodes
    without edges (they are their own component). Returns ``(left_labels, right_labels)`` with
    columns ``(left, label)`` and ``(right, label)``, ids as text. Each right node only links its left nodes to the
    smallest of them; the rounds then run on left ids alone, however long the right ones are."""
    pairs = edges.select(F.col(left).cast("string").alias(left), F.col(right).cast("string").alias(right))
    hubs = pairs.groupBy(right).agg(F.min(left).alias("_hub"))
    comp = connected_components(pairs.join(hubs, right), left, "_hub")
    left_labels = comp.select(F.col("node").alias(left), F.col("root").alias("label"))
    right_labels = hubs.join(comp, hubs["_hub"] == comp["node"]).select(right, F.col("root").alias("label"))
    if nodes is not None:
        alone = nodes.select(F.col(left).cast("string").alias(left)).join(left_labels, left, "left_anti")
        left_labels = left_labels.unionByName(alone.select(left, F.col(left).alias("label")))
    return left_labels, right_labels
