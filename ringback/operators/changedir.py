"""Detection of "change of direction" calls and the reports built on it.

Rule: take the distinct calls between two different numbers that have each
called the other at any time.  Order each pair's calls by time, both directions
together (ties broken by the other five columns, NULLs last).  A call is
flagged (``deny_period``) when it comes less than N seconds after the pair's
previous call, whichever way that call went.  The pair's first call, and calls
with no time, get NULL; a gap of exactly N is not flagged.

Plan.  A pair is reciprocal exactly when its distinct calls have two different
callers, so no self-join is needed: the distinct calls are shuffled once by
``(lo, hi, minute)`` and the previous call time comes from
:func:`ringback.operators.ordered.with_previous`, whose per-minute summary also
yields each pair's smallest and largest caller.  A hot pair is therefore spread
over as many tasks as it has minutes with calls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringback.functions.pairs import pair_hi, pair_lo, sum_of_squares_key
from ringback.functions.timeconv import MICROS_PER_SECOND, epoch_micros, utc_date
from ringback.operators.calls import (
    OTHER_COLUMNS,
    distinct_call_set,
    epoch_micros_sql,
    group_num_sql,
    is_pair_call,
    with_ce_ts,
)
from ringback.operators.ordered import with_previous, with_running_count
from ringback.sources.schemas import REPORT_COLUMNS

DEFAULT_THRESHOLD = 1800
# Width of the time slices a pair's calls are split into for the ordered window.
DEFAULT_SPLIT_SECONDS = 60
_LAST_PART = 2**62


def threshold_seconds(n) -> int:
    """Validate a threshold N: a whole number of seconds (int or integer text)."""
    if isinstance(n, bool):
        raise ValueError(f"threshold must be a whole number of seconds, got {n!r}")
    if isinstance(n, int):
        return n
    if isinstance(n, str) and n.strip().lstrip("+-").isdigit() and n.strip().isascii():
        return int(n.strip())
    raise ValueError(f"threshold must be a whole number of seconds, got {n!r}")


def call_order() -> list[Column]:
    """Order of a pair's calls: time, then the other five columns, all ascending with NULLs last."""
    return [F.col("us").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in OTHER_COLUMNS]


def call_order_key() -> Column:
    """One sortable value per call that orders calls exactly as :func:`call_order` does."""
    parts = [F.col("us"), F.col("calling_number"), F.col("called_number")]
    for c in OTHER_COLUMNS[2:]:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def time_part(split_seconds: int) -> Column:
    """Time slice of a call (its start in epoch microseconds), non-decreasing in time.

    Calls without a time share the last slice.  The result is never NULL.
    """
    width = F.lit(int(split_seconds) * MICROS_PER_SECOND)
    us = F.col("us")
    return F.coalesce(us - F.pmod(us, width), F.lit(_LAST_PART))


def pair_timeline(calls: DataFrame, split_seconds: int = DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Distinct calls between two different numbers, with their pair and the pair's previous call.

    Columns: ``us`` (epoch microseconds), the five other call columns, ``lo``,
    ``hi``, ``prev_us`` (time of the pair's previous call, either direction),
    ``prev_calling_number`` (who placed that call) and ``reciprocal`` (the pair
    has calls both ways).  Calls with a missing number
    and self-calls are not part of any pair and are left out.
    """
    d = distinct_call_set(calls).where(is_pair_call())
    d = d.withColumn("lo", F.least("calling_number", "called_number")).withColumn(
        "hi", F.greatest("calling_number", "called_number")
    )
    t = with_previous(
        d,
        keys=["lo", "hi"],
        order=call_order(),
        part=time_part(split_seconds),
        value="us",
        out="prev_us",
        group_aggs={"_min_caller": ("min", "calling_number"), "_max_caller": ("max", "calling_number")},
        carry=["calling_number"],
        order_key=call_order_key(),
    )
    return t.withColumn("reciprocal", F.col("_min_caller") != F.col("_max_caller")).drop("_min_caller", "_max_caller")


def gap_flag(us: Column, prev_us: Column, n_seconds: int) -> Column:
    """True when the gap is under N seconds, false when N or more, NULL when a time is missing."""
    return (us - prev_us) < F.lit(int(n_seconds) * MICROS_PER_SECOND)


def annotated_calls(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Reciprocal-pair calls with ``us``, report columns, ``lo``/``hi``, ``prev_us`` and ``deny_period``."""
    n = threshold_seconds(n_seconds)
    t = pair_timeline(calls, split_seconds).where(F.col("reciprocal"))
    return with_ce_ts(t).withColumn("deny_period", gap_flag(F.col("us"), F.col("prev_us"), n))


def previous_call_in_pair(calls: DataFrame, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Each distinct reciprocal call with ``prev_ts``, the time of its pair's previous call."""
    t = pair_timeline(calls, split_seconds).where(F.col("reciprocal"))
    return with_ce_ts(t).select(*REPORT_COLUMNS, F.timestamp_micros("prev_us").alias("prev_ts"))


def gap_flags(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Each distinct reciprocal call with ``prev_ts`` and ``deny_period``."""
    a = annotated_calls(calls, n_seconds, split_seconds)
    return a.select(*REPORT_COLUMNS, F.timestamp_micros("prev_us").alias("prev_ts"), "deny_period")


def changedir_annotated(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Every distinct call of a reciprocal pair with ``group_num`` and ``deny_period``, sorted by time and caller."""
    a = annotated_calls(calls, n_seconds, split_seconds)
    return a.select(*REPORT_COLUMNS, sum_of_squares_key().alias("group_num"), "deny_period").orderBy(
        F.col("ce_ts").asc_nulls_last(), F.col("calling_number").asc_nulls_last()
    )


def changedir_flagged(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """The flagged calls: reciprocal-pair calls within N seconds of the pair's previous call."""
    a = annotated_calls(calls, n_seconds, split_seconds)
    return a.where(F.col("deny_period")).select(*REPORT_COLUMNS)


def changedir_count(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """One row, ``flagged``: the number of flagged calls (0 for an empty table)."""
    a = annotated_calls(calls, n_seconds, split_seconds)
    return a.agg(F.count_if(F.col("deny_period")).cast("long").alias("flagged"))


def calls_with_flag(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Every distinct call, self-calls and one-way calls included, with ``us`` and whether it is ``flagged``."""
    t = pair_timeline(calls, split_seconds)
    flagged = F.col("reciprocal") & gap_flag(F.col("us"), F.col("prev_us"), threshold_seconds(n_seconds))
    in_pairs = t.select("us", *OTHER_COLUMNS, F.coalesce(flagged, F.lit(False)).alias("flagged"))
    outside = distinct_call_set(calls).where(~F.coalesce(is_pair_call(), F.lit(False))).withColumn("flagged", F.lit(False))
    return in_pairs.unionByName(outside)


def all_except_changedir(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Every distinct call that is not flagged: one-way calls, self-calls, first calls and the rest.

    The distinct calls are split by the same flag instead of being subtracted,
    so no set difference (and no second shuffle of the whole set) is needed.
    """
    return with_ce_ts(calls_with_flag(calls, n_seconds, split_seconds).where(~F.col("flagged"))).select(*REPORT_COLUMNS)


def newly_flagged(before: DataFrame, added: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Calls that are flagged once ``added`` joins the call table ``before``, and were not until then.

    New calls can make an old pair reciprocal or come shortly before an old call, so old calls may be among them:
    ``already_stored`` tells them apart.  Only pairs with added calls are looked at, and both states come out of one
    pass: each call meets the pair's previous call now and the previous one among the old calls.
    """
    n = threshold_seconds(n_seconds)

    def pair_calls(calls: DataFrame, old: bool) -> DataFrame:
        named = calls.where(is_pair_call()).withColumn("lo", pair_lo()).withColumn("hi", pair_hi())
        return named.select(epoch_micros("idp_recieved").alias("us"), *OTHER_COLUMNS, "lo", "hi", F.lit(old).alias("old"))

    new = pair_calls(added, False)
    both = new.unionByName(pair_calls(before, True).join(new.select("lo", "hi").distinct(), ["lo", "hi"], "left_semi"))
    calls = both.groupBy("us", *OTHER_COLUMNS, "lo", "hi").agg(F.max("old").alias("old"))
    calls = calls.withColumn("old_us", F.when(F.col("old"), F.col("us"))).withColumn("old_caller", F.when(F.col("old"), F.col("calling_number")))
    callers = {f"{fn}_{c}": (fn, c) for c in ("calling_number", "old_caller") for fn in ("min", "max")}
    t = with_previous(calls, ["lo", "hi"], call_order(), time_part(split_seconds), "us", "prev_us", callers, latest=["old_us"])
    now = (F.col("min_calling_number") != F.col("max_calling_number")) & gap_flag(F.col("us"), F.col("prev_us"), n)
    then = F.col("old") & (F.col("min_old_caller") != F.col("max_old_caller")) & gap_flag(F.col("us"), F.col("latest_old_us"), n)
    return with_ce_ts(t.where(now & ~F.coalesce(then, F.lit(False)))).select(*REPORT_COLUMNS, F.col("old").alias("already_stored"))


def changedir_flagged_compat(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Flagged calls with pairs grouped by the sum-of-squares key ``group_num``, collisions included.

    Different pairs whose ``group_num`` is equal share one time order and can
    flag each other.  A reciprocal call whose numbers are not integers has no
    ``group_num``; the job then fails instead of merging such calls.
    """
    n = threshold_seconds(n_seconds)
    r = pair_timeline(calls, split_seconds).where(F.col("reciprocal")).select("us", *OTHER_COLUMNS)
    key = sum_of_squares_key()
    checked = F.when(
        key.isNull(), F.raise_error(F.lit("a reciprocal call has a number that is not an integer"))
    ).otherwise(key)
    r = r.withColumn("group_num", checked)
    t = with_previous(r, ["group_num"], call_order(), time_part(split_seconds), "us", "prev_us")
    return with_ce_ts(t.where(gap_flag(F.col("us"), F.col("prev_us"), n))).select(*REPORT_COLUMNS)


DEFAULT_SWEEP = (60, 300, 900, 1800, 3600, 7200)


def changedir_count_sweep(calls: DataFrame, thresholds: Iterable = DEFAULT_SWEEP, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Flagged-call counts for several thresholds in one pass over the annotated calls."""
    ns = sorted({threshold_seconds(n) for n in thresholds})
    if not ns:
        raise ValueError("at least one threshold is needed")
    t = pair_timeline(calls, split_seconds).where(F.col("reciprocal"))
    gap = F.col("us") - F.col("prev_us")
    counts = t.agg(
        *[F.count_if(gap < F.lit(n * MICROS_PER_SECOND)).cast("long").alias(f"c{i}") for i, n in enumerate(ns)]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).cast("int").alias("n_seconds"), F.col(f"c{i}").alias("flagged")) for i, n in enumerate(ns)])
    )
    return counts.select(stacked.alias("s")).select("s.n_seconds", "s.flagged")


def flagged_per_pair(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Per reciprocal pair: its distinct calls, how many were flagged, first and last call time."""
    a = annotated_calls(calls, n_seconds, split_seconds)
    return a.groupBy("lo", "hi").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("deny_period")).cast("long").alias("flagged"),
        F.min("ce_ts").alias("first_ts"),
        F.max("ce_ts").alias("last_ts"),
    )


def flagged_by_day(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Per UTC day: distinct calls, reciprocal-pair calls and flagged calls (NULL day for calls without time)."""
    n = threshold_seconds(n_seconds)
    t = pair_timeline(calls, split_seconds)
    in_pairs = t.select(
        "us",
        F.col("reciprocal").cast("int").alias("recip"),
        F.coalesce(F.col("reciprocal") & gap_flag(F.col("us"), F.col("prev_us"), n), F.lit(False))
        .cast("int")
        .alias("flag"),
    )
    outside = distinct_call_set(calls).where(~F.coalesce(is_pair_call(), F.lit(False))).select(
        "us", F.lit(0).alias("recip"), F.lit(0).alias("flag")
    )
    allc = in_pairs.unionByName(outside).withColumn("day", utc_date("us"))
    return allc.groupBy("day").agg(
        F.count(F.lit(1)).alias("distinct_calls"),
        F.sum("recip").cast("long").alias("reciprocal"),
        F.sum("flag").cast("long").alias("flagged"),
    )


def flag_chains(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Bursts of quick successive calls per pair.

    A chain starts at a call that is not flagged and takes every following
    flagged call of the pair.  One row per chain with at least one flagged call.
    """
    a = annotated_calls(calls, n_seconds, split_seconds)
    starts = ~F.coalesce(F.col("deny_period"), F.lit(False))
    c = with_running_count(a, ["lo", "hi"], call_order(), time_part(split_seconds), starts, "chain")
    g = c.groupBy("lo", "hi", "chain").agg(
        F.min("us").alias("start_us"),
        F.max("us").alias("end_us"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("deny_period")).alias("flagged"),
    )
    return g.where(F.col("flagged") > 0).select(
        "lo",
        "hi",
        F.timestamp_micros("start_us").alias("start_ts"),
        F.timestamp_micros("end_us").alias("end_ts"),
        F.col("calls").cast("long").alias("calls"),
        ((F.col("end_us") - F.col("start_us")) / F.lit(float(MICROS_PER_SECOND))).alias("seconds"),
    )


def callback_directions(calls: DataFrame, n_seconds=DEFAULT_THRESHOLD, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Reciprocal-pair calls that have a previous call, split by that call's direction.

    ``direction`` is ``reverse`` when the previous call of the pair went the
    other way (a true call-back) and ``same`` when the same number called
    again.  Per direction: ``calls`` and ``flagged`` (within N seconds).  The
    detection rule does not look at direction; this shows how many flags are
    call-backs and how many are repeats.
    """
    a = annotated_calls(calls, n_seconds, split_seconds).where(F.col("prev_calling_number").isNotNull())
    direction = F.when(F.col("prev_calling_number") == F.col("calling_number"), F.lit("same")).otherwise(
        F.lit("reverse")
    )
    return a.groupBy(direction.alias("direction")).agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.count_if(F.col("deny_period")).cast("long").alias("flagged"),
    )


def hot_pairs(calls: DataFrame, share: float = 0.01) -> DataFrame:
    """Number pairs (self-calls included) holding more than ``share`` of all distinct calls.

    These are the groups the ordered window has to split; the total is a
    one-row aggregate, so no pair list passes through the driver.
    """
    d = distinct_call_set(calls)
    per = (
        d.where(F.col("calling_number").isNotNull() & F.col("called_number").isNotNull())
        .groupBy(pair_lo().alias("lo"), pair_hi().alias("hi"))
        .agg(F.count(F.lit(1)).cast("long").alias("calls"))
    )
    total = d.agg(F.count(F.lit(1)).alias("total"))
    return (
        per.crossJoin(F.broadcast(total))
        .where(F.col("calls") > F.lit(float(share)) * F.col("total"))
        .select("lo", "hi", "calls", (F.col("calls") / F.col("total")).alias("share"))
    )


# Bins per power of ten in the gap histogram.
GAP_BINS_PER_DECADE = 10


def gap_histogram(calls: DataFrame, split_seconds=DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Gaps between successive calls of reciprocal pairs, binned on a log scale.

    Bin ``b`` holds gaps ``g`` (seconds) with ``10^(b/10) <= g < 10^((b+1)/10)``;
    gaps of zero (two calls at one instant) get their own bin with bounds 0.
    Columns: ``lower`` and ``upper`` in seconds and ``gaps``.  This is the table
    to read before choosing N.
    """
    t = pair_timeline(calls, split_seconds).where(F.col("reciprocal") & F.col("prev_us").isNotNull())
    t = t.where(F.col("us").isNotNull())
    gap = (F.col("us") - F.col("prev_us")) / F.lit(float(MICROS_PER_SECOND))
    b = F.when(gap > 0, F.floor(F.log10(gap) * F.lit(GAP_BINS_PER_DECADE)))
    h = t.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).cast("long").alias("gaps"))
    per = F.lit(float(GAP_BINS_PER_DECADE))
    return h.select(
        F.when(F.col("bin").isNull(), F.lit(0.0)).otherwise(F.pow(F.lit(10.0), F.col("bin") / per)).alias("lower"),
        F.when(F.col("bin").isNull(), F.lit(0.0)).otherwise(F.pow(F.lit(10.0), (F.col("bin") + 1) / per)).alias("upper"),
        "gaps",
    )


def service_code_mix(calls: DataFrame) -> DataFrame:
    """Distinct calls per UTC day and code combination, to spot feeds that change their codes.

    One row per (day, event type, service key, basic service code) with distinct
    calls; calls without a time form the NULL day, NULL codes their own group.
    """
    d = distinct_call_set(calls)
    return d.groupBy(
        utc_date("us").alias("day"), "event_type_bscm", "service_key", "ext_basic_service_code"
    ).agg(F.count(F.lit(1)).cast("long").alias("calls"))


def _pair_rows(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("calling_number").isNotNull() & F.col("called_number").isNotNull()).select(
        "*", pair_lo().alias("lo"), pair_hi().alias("hi")
    )


def reciprocal_pairs(calls: DataFrame) -> DataFrame:
    """Pairs of different numbers with calls both ways: counts per direction, first and last time."""
    p = _pair_rows(calls).where(F.col("lo") != F.col("hi"))
    g = p.groupBy("lo", "hi").agg(
        F.count_if(F.col("calling_number") == F.col("lo")).cast("long").alias("lo_to_hi"),
        F.count_if(F.col("calling_number") == F.col("hi")).cast("long").alias("hi_to_lo"),
        F.min(epoch_micros("idp_recieved")).alias("first_us"),
        F.max(epoch_micros("idp_recieved")).alias("last_us"),
    )
    return g.where((F.col("lo_to_hi") > 0) & (F.col("hi_to_lo") > 0)).select(
        "lo",
        "hi",
        "lo_to_hi",
        "hi_to_lo",
        F.timestamp_micros("first_us").alias("first_ts"),
        F.timestamp_micros("last_us").alias("last_ts"),
    )


def pair_call_summary(calls: DataFrame) -> DataFrame:
    """All calls by unordered pair: rows, distinct calls, directions, self-call and reciprocal flags.

    Two aggregations over the same pair key (raw rows, then distinct rows) are
    combined from one distinct pass: each distinct row carries its repeat count.
    """
    per_row = (
        calls.where(F.col("calling_number").isNotNull() & F.col("called_number").isNotNull())
        .select(epoch_micros("idp_recieved").alias("us"), *OTHER_COLUMNS)
        .groupBy("us", *OTHER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    p = per_row.select("*", pair_lo().alias("lo"), pair_hi().alias("hi"))
    g = p.groupBy("lo", "hi").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct"),
        F.max((F.col("calling_number") == F.col("lo")).cast("int")).alias("_fwd"),
        F.max((F.col("calling_number") == F.col("hi")).cast("int")).alias("_rev"),
    )
    self_call = F.col("lo") == F.col("hi")
    return g.select(
        "lo",
        "hi",
        "rows",
        "distinct",
        F.when(self_call, F.lit(1)).otherwise(F.col("_fwd") + F.col("_rev")).cast("int").alias("directions"),
        self_call.alias("self"),
        (~self_call & (F.col("_fwd") == 1) & (F.col("_rev") == 1)).alias("reciprocal"),
    )


def group_num_collisions(calls: DataFrame) -> DataFrame:
    """Sum-of-squares keys shared by two or more different reciprocal pairs."""
    p = reciprocal_pairs(calls).select("lo", "hi", sum_of_squares_key("lo", "hi").alias("group_num"))
    g = p.where(F.col("group_num").isNotNull()).groupBy("group_num").agg(
        F.count(F.lit(1)).cast("long").alias("n_pairs"),
        F.sort_array(F.collect_list(F.concat_ws("-", "lo", "hi"))).alias("pairs"),
    )
    return g.where(F.col("n_pairs") >= 2)


def top_callers(calls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` numbers placing the most distinct calls, with their distinct callees.

    Ranking is a global top-k: each partition keeps its own best ``k`` before
    the single final merge, so only ``k`` rows per partition are moved.
    """
    k = int(k)
    d = distinct_call_set(calls).where(F.col("calling_number").isNotNull())
    per = d.groupBy("calling_number").agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.count_distinct("called_number").cast("long").alias("callees"),
    )
    top = per.orderBy(F.col("calls").desc(), F.col("calling_number").asc()).limit(k)
    w = Window.orderBy(F.col("calls").desc(), F.col("calling_number").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "calling_number", "calls", "callees")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the reports return.  They read the
# tables as views named after them and are written independently of the plan
# above: reciprocity with EXISTS, one window per exact pair.
# ---------------------------------------------------------------------------

def distinct_us_sql(calls: str = "call_records") -> str:
    """Distinct calls of relation ``calls`` keyed by epoch microseconds ``us``."""
    return f"""
SELECT DISTINCT {epoch_micros_sql('idp_recieved')} AS us,
  calling_number, called_number, event_type_bscm, service_key, ext_basic_service_code
FROM {calls}
"""


def annotated_cte_sql(calls: str = "call_records", n_seconds: int = DEFAULT_THRESHOLD) -> str:
    """CTEs ``d`` (distinct calls), ``a`` (reciprocal-pair calls with ``prev_us`` and ``deny_period``)."""
    return f"""
WITH d AS ({distinct_us_sql(calls)}),
r AS (
  SELECT * FROM d
  WHERE calling_number <> called_number
    AND EXISTS (SELECT 1 FROM {calls} c
                WHERE c.calling_number = d.called_number AND c.called_number = d.calling_number)),
w AS (
  SELECT *, lag(us) OVER (
      PARTITION BY least(calling_number, called_number), greatest(calling_number, called_number)
      ORDER BY us NULLS LAST, calling_number NULLS LAST, called_number NULLS LAST,
               event_type_bscm NULLS LAST, service_key NULLS LAST, ext_basic_service_code NULLS LAST) AS prev_us
  FROM r),
a AS (SELECT *, us - prev_us < {int(n_seconds)} * CAST(1000000 AS BIGINT) AS deny_period FROM w)
"""


_DISTINCT_US_SQL = distinct_us_sql()
_ANNOTATED_CTE = annotated_cte_sql()

_REPORT_SELECT = """make_timestamp(us) AS ce_ts, calling_number, called_number,
       event_type_bscm, service_key, ext_basic_service_code"""



def flagged_calls_sql(calls: str = "call_records") -> str:
    return annotated_cte_sql(calls) + f"SELECT {_REPORT_SELECT} FROM a WHERE deny_period"


def flagged_count_sql(calls: str = "call_records") -> str:
    return annotated_cte_sql(calls) + "SELECT CAST(count(*) FILTER (WHERE deny_period) AS BIGINT) AS flagged FROM a"


FLAGGED_CALLS_SQL = flagged_calls_sql()
FLAGGED_COUNT_SQL = flagged_count_sql()

ANNOTATED_CALLS_SQL = _ANNOTATED_CTE + f"""
SELECT {_REPORT_SELECT}, {group_num_sql()} AS group_num, deny_period
FROM a ORDER BY ce_ts NULLS LAST, calling_number NULLS LAST
"""

PREVIOUS_CALL_SQL = _ANNOTATED_CTE + f"SELECT {_REPORT_SELECT}, make_timestamp(prev_us) AS prev_ts FROM a"

GAP_FLAG_SQL = _ANNOTATED_CTE + f"SELECT {_REPORT_SELECT}, make_timestamp(prev_us) AS prev_ts, deny_period FROM a"

ALL_EXCEPT_FLAGGED_SQL = _ANNOTATED_CTE + f"""
SELECT {_REPORT_SELECT} FROM d
EXCEPT
SELECT {_REPORT_SELECT} FROM a WHERE deny_period
"""

FLAGGED_COMPAT_SQL = f"""
WITH d AS ({_DISTINCT_US_SQL}),
r0 AS (
  SELECT *, {group_num_sql()} AS g FROM d
  WHERE calling_number <> called_number
    AND EXISTS (SELECT 1 FROM call_records c
                WHERE c.calling_number = d.called_number AND c.called_number = d.calling_number)),
r AS (SELECT *, CASE WHEN g IS NULL THEN error('non-integer number in a reciprocal pair') ELSE g END AS group_num
      FROM r0),
w AS (
  SELECT *, lag(us) OVER (
      PARTITION BY group_num
      ORDER BY us NULLS LAST, calling_number NULLS LAST, called_number NULLS LAST,
               event_type_bscm NULLS LAST, service_key NULLS LAST, ext_basic_service_code NULLS LAST) AS prev_us
  FROM r)
SELECT {_REPORT_SELECT} FROM w WHERE us - prev_us < 1800 * 1000000
"""

COUNT_SWEEP_SQL = _ANNOTATED_CTE + """
SELECT n_seconds, CAST(count(*) FILTER (WHERE us - prev_us < n_seconds * CAST(1000000 AS BIGINT)) AS BIGINT) AS flagged
FROM (SELECT unnest([60, 300, 900, 1800, 3600, 7200]) AS n_seconds) s CROSS JOIN a
GROUP BY n_seconds
"""

FLAGGED_PER_PAIR_SQL = _ANNOTATED_CTE + """
SELECT least(calling_number, called_number) AS lo, greatest(calling_number, called_number) AS hi,
       CAST(count(*) AS BIGINT) AS calls,
       CAST(count(*) FILTER (WHERE deny_period) AS BIGINT) AS flagged,
       make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts
FROM a GROUP BY 1, 2
"""

FLAGGED_BY_DAY_SQL = _ANNOTATED_CTE + """
SELECT CAST(make_timestamp(d.us) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS distinct_calls,
       CAST(count(a.calling_number) AS BIGINT) AS reciprocal,
       CAST(count(*) FILTER (WHERE a.deny_period) AS BIGINT) AS flagged
FROM d LEFT JOIN a
  ON d.us IS NOT DISTINCT FROM a.us AND d.calling_number = a.calling_number AND d.called_number = a.called_number
 AND d.event_type_bscm IS NOT DISTINCT FROM a.event_type_bscm AND d.service_key IS NOT DISTINCT FROM a.service_key
 AND d.ext_basic_service_code IS NOT DISTINCT FROM a.ext_basic_service_code
GROUP BY 1
"""

FLAG_CHAINS_SQL = _ANNOTATED_CTE + """,
c AS (
  SELECT *, least(calling_number, called_number) AS lo, greatest(calling_number, called_number) AS hi,
         sum(CASE WHEN deny_period THEN 0 ELSE 1 END) OVER (
           PARTITION BY least(calling_number, called_number), greatest(calling_number, called_number)
           ORDER BY us NULLS LAST, calling_number NULLS LAST, called_number NULLS LAST,
                    event_type_bscm NULLS LAST, service_key NULLS LAST, ext_basic_service_code NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
  FROM a)
SELECT lo, hi, make_timestamp(min(us)) AS start_ts, make_timestamp(max(us)) AS end_ts,
       CAST(count(*) AS BIGINT) AS calls, CAST(max(us) - min(us) AS DOUBLE) / 1000000.0 AS seconds
FROM c GROUP BY lo, hi, chain HAVING count(*) FILTER (WHERE deny_period) > 0
"""

RECIPROCAL_PAIRS_SQL = f"""
SELECT lo, hi,
       CAST(count(*) FILTER (WHERE calling_number = lo) AS BIGINT) AS lo_to_hi,
       CAST(count(*) FILTER (WHERE calling_number = hi) AS BIGINT) AS hi_to_lo,
       make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts
FROM (SELECT *, least(calling_number, called_number) AS lo, greatest(calling_number, called_number) AS hi,
             {epoch_micros_sql('idp_recieved')} AS us
      FROM call_records WHERE calling_number <> called_number)
GROUP BY lo, hi
HAVING count(*) FILTER (WHERE calling_number = lo) > 0 AND count(*) FILTER (WHERE calling_number = hi) > 0
"""

PAIR_CALL_SUMMARY_SQL = f"""
WITH p AS (
  SELECT *, least(calling_number, called_number) AS lo, greatest(calling_number, called_number) AS hi,
         {epoch_micros_sql('idp_recieved')} AS us
  FROM call_records WHERE calling_number IS NOT NULL AND called_number IS NOT NULL)
SELECT lo, hi, CAST(count(*) AS BIGINT) AS "rows",
       CAST((SELECT count(*) FROM (SELECT DISTINCT us, calling_number, called_number, event_type_bscm, service_key,
             ext_basic_service_code FROM p p2 WHERE p2.lo = p.lo AND p2.hi = p.hi)) AS BIGINT) AS "distinct",
       CAST(count(DISTINCT calling_number) AS INTEGER) AS directions,
       lo = hi AS self,
       lo <> hi AND count(DISTINCT calling_number) = 2 AS reciprocal
FROM p GROUP BY lo, hi
"""

GROUP_NUM_COLLISIONS_SQL = f"""
WITH rp AS ({RECIPROCAL_PAIRS_SQL}),
k AS (SELECT lo, hi, {group_num_sql('lo', 'hi')} AS group_num FROM rp)
SELECT group_num, CAST(count(*) AS BIGINT) AS n_pairs, list_sort(list(lo || '-' || hi)) AS pairs
FROM k WHERE group_num IS NOT NULL GROUP BY group_num HAVING count(*) >= 2
"""

TOP_CALLERS_SQL = f"""
WITH d AS ({_DISTINCT_US_SQL}),
per AS (SELECT calling_number, CAST(count(*) AS BIGINT) AS calls,
               CAST(count(DISTINCT called_number) AS BIGINT) AS callees
        FROM d WHERE calling_number IS NOT NULL GROUP BY calling_number)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, calling_number) AS INTEGER) AS rank, calling_number, calls, callees
FROM per ORDER BY calls DESC, calling_number LIMIT 20
"""

CALLBACK_DIRECTIONS_SQL = _ANNOTATED_CTE + """,
p AS (
  SELECT *, lag(calling_number) OVER (
      PARTITION BY least(calling_number, called_number), greatest(calling_number, called_number)
      ORDER BY us NULLS LAST, calling_number NULLS LAST, called_number NULLS LAST,
               event_type_bscm NULLS LAST, service_key NULLS LAST, ext_basic_service_code NULLS LAST) AS prev_caller
  FROM a)
SELECT CASE WHEN prev_caller = calling_number THEN 'same' ELSE 'reverse' END AS direction,
       CAST(count(*) AS BIGINT) AS calls, CAST(count(*) FILTER (WHERE deny_period) AS BIGINT) AS flagged
FROM p WHERE prev_caller IS NOT NULL GROUP BY 1
"""

HOT_PAIRS_SQL = f"""
WITH d AS ({_DISTINCT_US_SQL})
SELECT least(calling_number, called_number) AS lo, greatest(calling_number, called_number) AS hi,
       CAST(count(*) AS BIGINT) AS calls, count(*) / (SELECT count(*) FROM d) AS share
FROM d WHERE calling_number IS NOT NULL AND called_number IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 0.01 * (SELECT count(*) FROM d)
"""

SERVICE_CODE_MIX_SQL = f"""
SELECT CAST(make_timestamp(us) AS DATE) AS day, event_type_bscm, service_key, ext_basic_service_code,
       CAST(count(*) AS BIGINT) AS calls
FROM ({_DISTINCT_US_SQL}) GROUP BY ALL
"""

GAP_HISTOGRAM_SQL = _ANNOTATED_CTE + """
SELECT CASE WHEN bin IS NULL THEN 0.0 ELSE pow(10.0, bin / 10.0) END AS lower,
       CASE WHEN bin IS NULL THEN 0.0 ELSE pow(10.0, (bin + 1) / 10.0) END AS upper,
       CAST(count(*) AS BIGINT) AS gaps
FROM (SELECT CASE WHEN us - prev_us > 0 THEN floor(log10((us - prev_us) / 1000000.0) * 10) END AS bin
      FROM a WHERE prev_us IS NOT NULL AND us IS NOT NULL)
GROUP BY bin
"""
