"""The past of the call table: when reports changed, which old calls can go, and all calls of a number."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringback.functions.timeconv import MICROS_PER_SECOND, epoch_micros
from ringback.operators import changedir
from ringback.operators.calls import OTHER_COLUMNS, distinct_call_set, epoch_micros_sql, is_pair_call, with_ce_ts
from ringback.operators.ordered import with_previous
from ringback.sources.schemas import REPORT_COLUMNS

LIVE, WITNESS, ARCHIVED = "live", "witness", "archived"


def flag_timeline(stored: DataFrame, ledger: DataFrame, n_seconds=changedir.DEFAULT_THRESHOLD, split_seconds=changedir.DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """For each call of a reciprocal pair: when it was ``loaded_at``, first ``listed_at`` and first ``flagged_at``.

    ``stored`` has the call columns with ``source_file`` and ``load_id``; its rows count from the moment ``ledger``
    records their load, and rows of unrecorded loads never do.  A call is listed once its pair has calls both ways, and
    flagged once an earlier call of the pair, less than N seconds before it, is loaded too (never: NULL).
    """
    width = changedir.threshold_seconds(n_seconds) * MICROS_PER_SECOND
    loads = ledger.where("loaded_at is not null").groupBy("source_file", "load_id").agg(F.min("loaded_at").alias("loaded_at"))
    rows = stored.where(is_pair_call()).join(loads, ["source_file", "load_id"])
    calls = rows.groupBy(epoch_micros("idp_recieved").alias("us"), *OTHER_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))
    upward = F.col("calling_number") < F.col("called_number")
    calls = calls.select(
        "*", F.least("calling_number", "called_number").alias("lo"), F.greatest("calling_number", "called_number").alias("hi"),
        F.when(upward, F.col("loaded_at")).alias("up_at"), F.when(~upward, F.col("loaded_at")).alias("down_at"),
    )
    both_ways = {"first_up": ("min", "up_at"), "first_down": ("min", "down_at")}
    t = with_previous(calls, ["lo", "hi"], changedir.call_order(), changedir.time_part(split_seconds), "us", "prev_us", both_ways)
    t = t.where("first_up is not null and first_down is not null").withColumn("listed_at", F.greatest("loaded_at", "first_up", "first_down"))
    kept = ["us", *OTHER_COLUMNS, "loaded_at", "listed_at"]
    if width <= 0:
        t = t.select(*kept, F.lit(None).cast("timestamp").alias("flagged_at"))
    else:
        t = _first_near_load(t, kept, width).withColumn("flagged_at", F.when(F.col("us").isNotNull() & F.col("near_at").isNotNull(), F.greatest("listed_at", "near_at")))
    return with_ce_ts(t).select(*REPORT_COLUMNS, "loaded_at", "listed_at", "flagged_at")


def _first_near_load(calls: DataFrame, kept: list[str], width: int) -> DataFrame:
    """``kept`` columns and ``near_at``: the earliest load of a call of the pair less than ``width`` before each one.

    The time is cut into blocks of ``width``, so these calls lie in the call's own block, before it, or in the block
    before that, from some point on.  Each call asks in both blocks, and a running minimum answers both questions.
    """
    block = F.col("us") - F.pmod("us", F.lit(width))
    asks = F.explode(F.array(
        F.struct(block.alias("block"), F.col("us").alias("since"), F.lit(True).alias("own")),
        F.struct((block - width).alias("block"), (F.col("us") - width + 1).alias("since"), F.lit(False).alias("own")),
    ))
    asked = calls.select("lo", "hi", *kept, asks.alias("ask")).select("*", "ask.*")
    group = Window.partitionBy("lo", "hi", "block")
    loaded = F.when(F.col("own"), F.col("loaded_at"))
    before = F.min(loaded).over(group.orderBy(F.desc("own"), *changedir.call_order()).rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(loaded).over(group.orderBy(F.desc("since")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    answered = asked.withColumn("near_at", F.when(F.col("own"), before).otherwise(after))
    return answered.groupBy(*kept).agg(F.min("near_at").alias("near_at"))


def _micros(moment: dt.datetime) -> int:
    """Epoch microseconds of a time; one without a zone is in UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return (aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def with_place(rows: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Add ``place`` to call rows: whether each can leave the call table without changing flags from ``cutoff`` on.

    Calls from the cutoff on, and those without a time, are ``live``.  Of older calls the last one from each number to
    each other number stays as a ``witness``: it shows that the pair has called this way, and it is all that a later
    call's gap can depend on.  Of witnesses at one instant the one whose codes sort last stays.  All others are
    ``archived``.  Repeated rows share a place; other columns are kept.
    """
    us, codes = epoch_micros("idp_recieved"), OTHER_COLUMNS[2:]
    old = rows.where((us < _micros(cutoff)) & is_pair_call())
    last = F.max(F.struct(us.alias("us"), *[c for k in codes for c in (F.col(k).isNull().alias(f"no_{k}"), F.col(k))])).alias("last")
    witnesses = old.groupBy("calling_number", "called_number").agg(last).alias("w")
    r = rows.withColumn("_us", us).alias("r")
    # All columns are in the key, so a pair with very many old calls is spread over all tasks.
    same = [F.col(f"r.{c}") == F.col(f"w.{c}") for c in OTHER_COLUMNS[:2]] + [F.col("r._us") == F.col("w.last.us")]
    same += [F.col(f"r.{c}").eqNullSafe(F.col(f"w.last.{c}")) for c in codes]
    live = F.col("r._us").isNull() | (F.col("r._us") >= _micros(cutoff))
    place = F.when(live, LIVE).when(F.col("w.last").isNotNull(), WITNESS).otherwise(ARCHIVED)
    return r.join(witnesses, reduce(lambda a, b: a & b, same), "left").select(*[F.col(f"r.{c}") for c in rows.columns], place.alias("place"))


def distinct_places(placed: DataFrame) -> DataFrame:
    """Each distinct call of :func:`with_place` once, with its time as ``ce_ts``."""
    calls = placed.select(epoch_micros("idp_recieved").alias("us"), *OTHER_COLUMNS, "place").distinct()
    return with_ce_ts(calls).select(*REPORT_COLUMNS, "place")


def calls_by_number(calls: DataFrame, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """Each distinct call once for each ``number`` in it, with whether the number ``placed`` it and whether it is ``flagged``."""
    c = with_ce_ts(changedir.calls_with_flag(calls, n_seconds))
    numbers = F.array_distinct(F.array_compact(F.array("calling_number", "called_number")))
    placed = F.coalesce(F.col("number") == F.col("calling_number"), F.lit(False))
    return c.withColumn("number", F.explode(numbers)).select("number", *REPORT_COLUMNS, placed.alias("placed"), "flagged")


# Reference SQL (DuckDB dialect).
_CODES_DOWN = ", ".join(f"{c} DESC NULLS FIRST" for c in OTHER_COLUMNS[2:])
_OTHERS = ", ".join(OTHER_COLUMNS)
_DISTINCT_US = f"SELECT DISTINCT {epoch_micros_sql('idp_recieved')} AS us, {_OTHERS} FROM call_records"

FLAG_TIMELINE_SQL = f"""
WITH c AS (SELECT {epoch_micros_sql('idp_recieved')} AS us, {_OTHERS}, min(loaded_at) AS loaded_at
           FROM stored_calls JOIN load_ledger USING (source_file, load_id)
           WHERE calling_number <> called_number GROUP BY ALL),
k AS (SELECT *, row_number() OVER (ORDER BY us NULLS LAST, calling_number, called_number,
                                   {', '.join(f'{c} NULLS LAST' for c in OTHER_COLUMNS[2:])}) AS place FROM c),
w AS (SELECT calling_number AS a, called_number AS b, min(loaded_at) AS first_at FROM c GROUP BY a, b),
l AS (SELECT k.*, greatest(loaded_at, x.first_at, y.first_at) AS listed_at
      FROM k JOIN w x ON x.a = calling_number AND x.b = called_number JOIN w y ON y.a = called_number AND y.b = calling_number),
n AS (SELECT l.place, min(e.loaded_at) AS near_at
      FROM l JOIN k e ON least(e.calling_number, e.called_number) = least(l.calling_number, l.called_number)
       AND greatest(e.calling_number, e.called_number) = greatest(l.calling_number, l.called_number)
       AND e.place < l.place AND l.us - e.us < 1800000000 GROUP BY l.place)
SELECT make_timestamp(us) AS ce_ts, {_OTHERS}, loaded_at, listed_at,
       CASE WHEN near_at IS NOT NULL THEN greatest(listed_at, near_at) END AS flagged_at
FROM l LEFT JOIN n USING (place)
"""

# Places of the calls for a cutoff on 7 March 2026 at midnight.
RETIRED_CALLS_SQL = f"""
WITH c AS ({_DISTINCT_US}),
k AS (SELECT *, us < epoch_us(TIMESTAMP '2026-03-07') AS old, calling_number <> called_number AS paired FROM c)
SELECT make_timestamp(us) AS ce_ts, {_OTHERS},
       CASE WHEN old IS NOT TRUE THEN 'live'
            WHEN paired AND row_number() OVER (PARTITION BY old, paired, calling_number, called_number
                                               ORDER BY us DESC, {_CODES_DOWN}) = 1 THEN 'witness'
            ELSE 'archived' END AS place
FROM k
"""

# The history of three numbers.
SUBSCRIBER_HISTORY_SQL = f"""
WITH c AS ({_DISTINCT_US}),
f AS ({changedir.FLAGGED_CALLS_SQL}),
n AS (SELECT unnest(['78005550199', '79000000001', '79000000002']) AS number)
SELECT number, make_timestamp(us) AS ce_ts, {', '.join(f'c.{x}' for x in OTHER_COLUMNS)},
       c.calling_number IS NOT DISTINCT FROM number AS placed,
       EXISTS (SELECT 1 FROM f WHERE f.ce_ts = make_timestamp(c.us)
               AND {' AND '.join(f'f.{x} IS NOT DISTINCT FROM c.{x}' for x in OTHER_COLUMNS)}) AS flagged
FROM n JOIN c ON c.calling_number = number OR c.called_number = number
"""
