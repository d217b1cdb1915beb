"""Connected components of a graph of any shape and size.

Alternates two steps over the edge table.  The large star links every larger neighbour
of a node to the smallest node around it; the small star does the same for smaller
neighbours.  Each component turns into a star around its smallest node, after a number
of rounds that grows with the logarithm of the graph, chains in any order included.
Every round is checkpointed, so a lost executor only costs the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringback.session import ensure_checkpoint_dir


def _star(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the smallest of each u's neighbours and itself as ``low``."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(low, "u").withColumn("low", F.least("u", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)``: every node of ``edges`` (a, b) with the smallest node it is connected to.

    An edge with a null end is left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a is not null and b is not null")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
        both = now.union(now.select("v", "u"))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _star(large)
        now = small.select("u", F.col("low").alias("v")).union(small.where("v <> low").select("v", "low")).distinct().checkpoint()
    found = now.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
