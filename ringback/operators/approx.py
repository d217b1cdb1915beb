"""Cheap summaries for very large call tables, and a learned threshold N.

All of them aggregate with map-side partial aggregation (sketches merge across
partitions), so no task sees more than its share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringback.functions.timeconv import MICROS_PER_SECOND, epoch_micros, utc_date
from ringback.operators import changedir

DEFAULT_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most count / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_numbers_per_day(calls: DataFrame) -> DataFrame:
    """Per UTC day: estimated distinct numbers among callers and callees together."""
    us = epoch_micros("idp_recieved")
    nums = calls.select(
        utc_date(us).alias("day"), F.explode(F.array("calling_number", "called_number")).alias("number")
    ).where(F.col("day").isNotNull())
    # A day whose numbers are all NULL still had a call and reports 0.
    return nums.groupBy("day").agg(
        F.approx_count_distinct("number", rsd=DISTINCT_RSD).cast("long").alias("numbers")
    )


def reciprocal_gaps(calls: DataFrame) -> DataFrame:
    """Gaps in seconds between successive calls of each reciprocal pair (``gap_seconds``)."""
    t = changedir.pair_timeline(calls).where(F.col("reciprocal"))
    gap = (F.col("us") - F.col("prev_us")) / F.lit(float(MICROS_PER_SECOND))
    return t.select(gap.alias("gap_seconds")).where(F.col("gap_seconds").isNotNull())


def gap_quantiles(calls: DataFrame, probabilities: Iterable[float] = DEFAULT_PROBABILITIES) -> DataFrame:
    """Approximate quantiles of the reciprocal-pair gaps, one row per probability."""
    ps = [float(p) for p in dict.fromkeys(probabilities)]
    if not ps:
        raise ValueError("at least one probability is needed")
    q = reciprocal_gaps(calls).agg(
        F.percentile_approx("gap_seconds", F.array(*[F.lit(p) for p in ps]), QUANTILE_ACCURACY).alias("q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("gap_seconds"))
    return q.select(F.explode(pairs).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.gap_seconds").cast("double").alias("gap_seconds")
    )


# Items tracked by the frequent-items sketch; count estimates are within about
# 3.5 / TRACKED_ITEMS of the total (0.035%).
TRACKED_ITEMS = 10_000


def top_callers(calls: DataFrame, share: float = 0.01, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Numbers placing more than ``share`` of all calls (rows with a caller, repeats counted).

    One pass: every partition builds a frequent-items sketch (``approx_top_k``)
    and only the sketches are merged, so no per-number rows are shuffled.
    Numbers above ``share`` are always returned (numbers between half of it and
    ``share`` may be); counts are estimates within about 3.5 / ``tracked`` of
    the total.  A smaller ``share`` makes the sketch track more items.
    """
    share = float(share)
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    c = calls.where(F.col("calling_number").isNotNull())
    cut = 0.75 * share
    k = int(1 / cut) + 1
    tracked = max(int(tracked), 4 * k)
    if tracked > 1_000_000:
        raise ValueError("share is too small for a sketch; count the callers exactly instead")
    sketch = c.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(calling_number, {k}, {int(tracked)})").alias("top"),
    )
    items = sketch.select("total", F.explode("top").alias("t")).select(
        F.col("t.item").alias("calling_number"), F.col("t.count").cast("long").alias("calls"), "total"
    )
    return items.where(F.col("calls") > F.lit(cut) * F.col("total")).select("calling_number", "calls")


def changedir_count(calls: DataFrame, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """The flagged-call count.

    The exact count is already a single pass with partial aggregation, so it
    is returned as the estimate (error 0).
    """
    return changedir.changedir_count(calls, n_seconds)


# Histogram bins of log10(gap seconds) used to learn a threshold.
_LOG_BIN = 0.05


def learn_callback_threshold(calls: DataFrame) -> DataFrame:
    """Learn N from the gap distribution of reciprocal pairs.

    Gaps between a pair's successive calls mix quick callbacks (seconds to
    minutes) with ordinary repeat calls (hours to days).  On a log scale the two
    form separate modes; the threshold maximising the between-class variance of
    the log-gap histogram (Otsu's method) separates them.  The histogram has a
    fixed number of bins, so the search runs on a bounded table.

    One row: ``n_seconds`` (the learned N, whole seconds), ``gaps``,
    ``quick`` (gaps below N) and ``quick_share``.  Gaps of zero seconds count as
    quick but have no place on a log scale.  When the gaps give no threshold, N,
    ``quick`` and ``quick_share`` are NULL.
    """
    g = reciprocal_gaps(calls).where(F.col("gap_seconds").isNotNull())
    b = g.where(F.col("gap_seconds") > 0).select(F.floor(F.log10("gap_seconds") / F.lit(_LOG_BIN)).cast("long").alias("bin"))
    hist = b.groupBy("bin").agg(F.count(F.lit(1)).cast("double").alias("n"))
    w_all = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_run = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    mid = (F.col("bin") + F.lit(0.5)) * F.lit(_LOG_BIN)
    h = (
        hist.withColumn("mid", mid)
        .withColumn("total", F.sum("n").over(w_all))
        .withColumn("mass", F.sum(F.col("n") * F.col("mid")).over(w_all))
        .withColumn("w0", F.sum("n").over(w_run))
        .withColumn("m0", F.sum(F.col("n") * F.col("mid")).over(w_run))
    )
    w1 = F.col("total") - F.col("w0")
    mu0 = F.col("m0") / F.col("w0")
    mu1 = (F.col("mass") - F.col("m0")) / w1
    h = h.withColumn("between", F.when(w1 > 0, F.col("w0") * w1 * (mu0 - mu1) * (mu0 - mu1)))
    h = h.withColumn("next_bin", F.lead("bin").over(Window.orderBy("bin")))
    best = h.where(F.col("between").isNotNull()).orderBy(F.col("between").desc(), F.col("bin").asc()).limit(1)
    # The cut lies midway (on the log scale) between the last bin below and the next bin above.
    edge = F.pow(F.lit(10.0), (F.col("bin") + F.lit(1) + F.col("next_bin")) / F.lit(2.0) * F.lit(_LOG_BIN))
    chosen = best.agg(F.first(F.greatest(F.lit(1), F.ceil(edge))).cast("long").alias("n_seconds"))  # one row, even without a threshold
    counts = g.crossJoin(F.broadcast(chosen)).agg(
        F.max("n_seconds").alias("n_seconds"),
        F.count(F.lit(1)).cast("long").alias("gaps"),
        F.count_if(F.col("gap_seconds") < F.col("n_seconds")).cast("long").alias("quick"),
    )
    return counts.select(
        F.col("n_seconds").cast("int").alias("n_seconds"),
        "gaps",
        F.when(F.col("n_seconds").isNotNull(), F.col("quick")).alias("quick"),
        F.when(F.col("n_seconds").isNotNull(), F.col("quick") / F.col("gaps")).alias("quick_share"),
    )

