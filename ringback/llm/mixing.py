"""Mix sources to target weights by repeating or leaving out whole documents.

Each source gets a repetition rate, its target size over its present size.  A document
appears as often as a Poisson variable with that mean says; the variable is read off a
hash of the document's id, or of its text if it has none, so the same run always gives
the same mix, and no document needs to know of any other.  The copies are then put in a random global order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_SOURCES = 10_000


def smoothed_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """``(source, weight)``: each source's bytes to a power, which brings large and small sources closer."""
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).cast("double")
    return docs.groupBy("source").agg(F.pow(size, exponent).alias("weight"))


def _poisson_steps(rates: DataFrame) -> DataFrame:
    """``(_source, _first, _steps)``: for each source the cumulative chances of ``_first``, ``_first + 1``, ... copies.

    Only numbers of copies near the mean are listed; all others together have no chance that a double could show.
    """
    spread = 12 * F.sqrt("rate") + 20
    first = F.greatest(F.floor(F.col("rate") - spread), F.lit(0)).cast("long")
    rows = rates.withColumn("_first", first).withColumn("k", F.explode(F.sequence("_first", F.ceil(F.col("rate") + spread).cast("long"))))
    k, rate = F.col("k").cast("double"), F.col("rate")
    # log(rate^k e^-rate / k!), with Stirling's series for factorials that do not fit a long.
    small = k * F.log(rate) - F.log(F.factorial(F.least("k", F.lit(20)).cast("int")))
    large = k * F.log(rate / k) + k - F.log(2 * math.pi * k) / 2 - 1 / (12 * k) + 1 / (360 * F.pow(k, F.lit(3))) - 1 / (1260 * F.pow(k, F.lit(5)))
    chance = F.when(k == 0, F.exp(-rate)).when(rate > 0, F.exp(F.when(k <= 20, small).otherwise(large) - rate)).otherwise(0.0)
    sums = rows.select("source", "_first", F.sum(chance).over(Window.partitionBy("source").orderBy("k")).alias("sum"))
    return sums.groupBy(F.col("source").alias("_source"), "_first").agg(F.array_sort(F.collect_list("sum")).alias("_steps"))


def repetition_rates(docs: DataFrame, weights: DataFrame, total_bytes: int | None = None) -> DataFrame:
    """``(source, rate)``: the mean number of copies that gives each source its share of ``total_bytes``.

    The total is by default that of the documents.  Sources without a positive weight get rate 0.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).cast("double").alias("bytes"))
    weights = weights.groupBy(F.col("source").alias("named")).agg(F.greatest(F.sum("weight"), F.lit(0.0)).cast("double").alias("weight"))
    both = sizes.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    sums = both.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    target = F.lit(float(total_bytes)) if total_bytes is not None else F.col("all_bytes")
    rate = F.try_divide(F.col("weight") * target, F.col("all_weight") * F.col("bytes"))
    return both.crossJoin(F.broadcast(sums)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _draw(seed: int, *more: str) -> Column:
    """A hash of each row's id and ``more``.  Null ids and empty lists add nothing to it: only rows without an id add their text."""
    return F.xxhash64(F.lit(seed), "doc_id", *more, F.filter(F.array("text"), lambda _: F.col("doc_id").isNull()))


def random_place(seed: int = 17) -> Column:
    """What :func:`mix_sources` sorts its rows by, to bring them in random order again later."""
    return _draw(seed + 1, "copy")


def mix_sources(docs: DataFrame, weights: DataFrame, total_bytes: int | None = None, seed: int = 17) -> DataFrame:
    """Copies of ``docs`` in random order, sources in proportion to ``weights`` (source, weight), plus ``copy`` from 1.

    Sizes count in bytes of text.  A null source is a source of its own; one that has no text at all gets
    no copies, as does one without a weight.  Rows with equal ids get the same number of copies, as do
    rows without an id that have equal texts.  A column already named ``copy`` is replaced.
    """
    table = _poisson_steps(repetition_rates(docs, weights, total_bytes))
    if table.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    else:
        table = table.checkpoint()  # a plain table on this side lets Spark split the hot sources of the other
    chance = (F.shiftrightunsigned(_draw(seed), 11) + 0.5) / float(1 << 53)
    copies = F.col("_first") + F.size(F.filter("_steps", lambda s: s <= chance))
    drawn = docs.drop("copy").join(table, F.col("source").eqNullSafe(F.col("_source")))
    drawn = drawn.withColumn("_copies", copies).where("_copies > 0").drop("_source", "_first", "_steps")
    drawn = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_copies")
    return drawn.withColumn("_order", random_place(seed)).repartition("_order").sortWithinPartitions("_order").drop("_order")
