"""Rings of numbers connected through reciprocal calling.

Nodes are numbers; an edge joins the two numbers of a reciprocal pair.  The ring of a
number is the smallest number (byte order) of its connected component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringback.operators.changedir import reciprocal_pairs
from ringback.operators.components import connected_components


def reciprocal_call_rings(calls: DataFrame) -> DataFrame:
    """Every number in a reciprocal pair with its ``ring`` (smallest member) and ``ring_size``."""
    edges = reciprocal_pairs(calls).select(F.col("lo").alias("a"), F.col("hi").alias("b"))
    labels = connected_components(edges).checkpoint()
    # A stored table of sizes lets the join split a giant ring over several tasks.
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("ring_size")).checkpoint()
    return labels.join(sizes, on="label").select(F.col("node").alias("number"), F.col("label").alias("ring"), "ring_size")
