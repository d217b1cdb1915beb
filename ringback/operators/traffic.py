"""How busy numbers and hours are: bursts of calls to many numbers, and calls running at once.

Both count what overlaps.  Instead of pairing every row with all rows near it, each row
says where it starts and where it stops counting, and a running sum over these steps is
the count at every instant.  The sum is split over time slices, so neither a number that
places a third of all calls nor a busy hour is one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringback.functions.timeconv import MICROS_PER_SECOND, epoch_micros
from ringback.operators import messages, setups
from ringback.operators.calls import epoch_micros_sql, is_pair_call
from ringback.operators.changedir import DEFAULT_THRESHOLD, threshold_seconds, time_part
from ringback.operators.ordered import with_previous, with_running_sum

DEFAULT_WINDOW = 3600
HOUR = 3600 * MICROS_PER_SECOND


def _slot(us: str, width: int) -> Column:
    return F.floor(F.col(us) / F.lit(width))


def _both_slots(us: str, width: int) -> Column:
    """The slots that a span of ``width`` from ``us`` on can touch."""
    return F.explode(F.array(_slot(us, width), _slot(us, width) + 1))


def calling_bursts(calls: DataFrame, window_seconds=DEFAULT_WINDOW, n_seconds=DEFAULT_THRESHOLD, split_seconds: int = 600) -> DataFrame:
    """Per calling number, the window in which it called the most different numbers, and how many of them called back.

    A window starts with one of the number's calls and takes all its calls less than ``window_seconds`` later; of equal
    windows the earliest counts.  Columns: ``calling_number, start_ts, callees, called_back``.  A callee called back if
    it called the number at or after the number's first call to it in the window, and within N seconds of it.  Calls
    without a time, self-calls and calls with a missing number do not count.
    """
    width, n = (threshold_seconds(s) * MICROS_PER_SECOND for s in (window_seconds, n_seconds))
    if width <= 0:
        raise ValueError("the window must be longer than 0 seconds")
    placed = calls.where(is_pair_call()).select(epoch_micros("idp_recieved").alias("us"), "calling_number", "called_number")
    placed = placed.where("us is not null").distinct()
    # A call counts for the windows that start up to `width` before it, but after the same pair's previous call.
    seen = with_previous(placed, ["calling_number", "called_number"], [F.col("us").asc()], time_part(split_seconds), "us", "prev_us")
    steps = F.explode(F.array(
        F.struct((F.greatest(F.col("us") - width, "prev_us") + 1).alias("us"), F.lit(1).alias("change")),
        F.struct(F.col("us"), F.lit(-1).alias("change")),
    ))
    moves = seen.select("calling_number", steps.alias("s")).select("calling_number", "s.us", "s.change")
    # A call stops counting right after its own instant, at which a window starts.  Of the calls of one instant the first
    # to stop sees all of them, itself already gone; the others see fewer, so they never win.
    counted = with_running_sum(moves, ["calling_number"], [F.col("us").asc(), F.col("change").desc()], time_part(split_seconds), F.col("change"), "left")
    windows = counted.where("change < 0").select("calling_number", "us", (F.col("left") + 1).alias("callees"))
    best = windows.groupBy("calling_number").agg(F.max(F.struct("callees", -F.col("us"))).alias("best"))
    best = best.select("calling_number", (-F.col("best.col2")).alias("start_us"), F.col("best.callees").alias("callees"))

    # The slot in the key spreads a busy number's calls over several tasks.
    windows = best.select("calling_number", "start_us", _both_slots("start_us", width).alias("slot"))
    inside = placed.withColumn("slot", _slot("us", width)).join(windows, ["calling_number", "slot"])
    inside = inside.where((F.col("us") >= F.col("start_us")) & (F.col("us") < F.col("start_us") + width))
    firsts = inside.groupBy("calling_number", "called_number").agg(F.min("us").alias("first_us"))
    wait = max(n, MICROS_PER_SECOND)
    f = firsts.select("*", _both_slots("first_us", wait).alias("slot")).alias("f")
    r = placed.withColumn("slot", _slot("us", wait)).alias("r")
    answers = (F.col("r.calling_number") == F.col("f.called_number")) & (F.col("r.called_number") == F.col("f.calling_number")) & (F.col("r.slot") == F.col("f.slot"))
    soon = (F.col("r.us") >= F.col("f.first_us")) & (F.col("r.us") < F.col("f.first_us") + n)
    back = f.join(r, answers & soon, "left_semi").select("calling_number", "called_number").distinct()
    back = back.groupBy("calling_number").agg(F.count(F.lit(1)).alias("called_back"))
    return best.join(back, "calling_number", "left").select(
        "calling_number", F.timestamp_micros("start_us").alias("start_ts"), "callees", F.coalesce("called_back", F.lit(0).cast("long")).alias("called_back")
    )


def hourly_traffic(decoded: DataFrame, split_seconds: int = 60) -> DataFrame:
    """Per UTC hour: ``calls`` that run in it, the ``peak`` number that run at once, and their ``busy_seconds`` in it.

    A call runs from its setup up to, not including, the report that ends it.  Setups signalled again, calls without
    such a report and calls of no length are left out.  A long call counts in every hour it runs in.
    """
    again = setups.repeated_setups(messages.filter_call_setup(decoded)).select(*setups.FRAME)
    ended = messages.setups_with_end(decoded).where("match is not null").join(again, setups.FRAME, "left_anti")
    runs = ended.select(epoch_micros("frame_time_epoch").alias("a"), epoch_micros("match.end_time_epoch").alias("b")).where("b > a")

    def hour(us: Column) -> Column:
        return us - F.pmod(us, F.lit(HOUR))

    a, b = F.col("a"), F.col("b")
    parts = runs.select("a", "b", F.explode(F.sequence(hour(a), hour(b - 1), F.lit(HOUR))).alias("hour"))
    parts = parts.select("hour", F.greatest("a", "hour").alias("a"), F.least(b, F.col("hour") + HOUR).alias("b"))
    steps = F.explode(F.array(
        F.struct(a.alias("us"), F.lit(1).alias("change"), F.lit(1).alias("calls"), (b - a).alias("busy")),
        F.struct(b.alias("us"), F.lit(-1).alias("change"), F.lit(0).alias("calls"), F.lit(0).cast("long").alias("busy")),
    ))
    moves = parts.select("hour", steps.alias("s")).groupBy("hour", "s.us").agg(*[F.sum(f"s.{c}").alias(c) for c in ("change", "calls", "busy")])
    counted = with_running_sum(moves, ["hour"], [F.col("us").asc()], time_part(split_seconds), F.col("change"), "running")
    found = counted.groupBy("hour").agg(F.sum("calls").alias("calls"), F.max("running").alias("peak"), (F.sum("busy") / float(MICROS_PER_SECOND)).alias("busy_seconds"))
    return found.withColumn("hour", F.timestamp_micros("hour"))


# Reference SQL (DuckDB dialect): every window and every instant is counted by joining all rows in it.
CALLING_BURSTS_SQL = f"""
WITH c AS (SELECT DISTINCT {epoch_micros_sql('idp_recieved')} AS us, calling_number AS a, called_number AS b
           FROM call_records WHERE calling_number <> called_number AND {epoch_micros_sql('idp_recieved')} IS NOT NULL),
w AS (SELECT s.a, s.us, count(DISTINCT c.b) AS callees
      FROM (SELECT DISTINCT a, us FROM c) s JOIN c ON c.a = s.a AND c.us >= s.us AND c.us < s.us + 3600000000 GROUP BY s.a, s.us),
best AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY a ORDER BY callees DESC, us) = 1),
f AS (SELECT best.a, c.b, min(c.us) AS us
      FROM best JOIN c ON c.a = best.a AND c.us >= best.us AND c.us < best.us + 3600000000 GROUP BY best.a, c.b)
SELECT a AS calling_number, make_timestamp(us) AS start_ts, callees,
       (SELECT count(DISTINCT f.b) FROM f JOIN c ON c.a = f.b AND c.b = f.a AND c.us >= f.us AND c.us < f.us + 1800000000
        WHERE f.a = best.a) AS called_back
FROM best
"""

HOURLY_TRAFFIC_SQL = f"""
WITH s AS (SELECT m.capture_file, m.frame_number, m.frame_time_epoch
           FROM signal_messages m JOIN ({messages.FILTER_CALL_SETUP_SQL}) USING (capture_file, frame_number)
           WHERE call_reference[1] IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY call_reference[1], calling_party, called_party_bcd
                                      ORDER BY frame_time_epoch, capture_file, frame_number) = 1),
r AS (SELECT {epoch_micros_sql('s.frame_time_epoch')} AS a, {epoch_micros_sql('e.frame_time_epoch')} AS b
      FROM s JOIN ({messages.SETUP_END_MATCH_SQL}) m USING (capture_file, frame_number)
      JOIN signal_messages e ON e.capture_file = m.end_capture_file AND e.frame_number = m.end_frame_number),
p AS (SELECT h, greatest(a, h) AS a, least(b, h + {HOUR}) AS b
      FROM (SELECT a, b, unnest(range(a - a % {HOUR}, b, {HOUR})) AS h FROM r WHERE b > a)),
k AS (SELECT h, max(n) AS peak
      FROM (SELECT t.h, t.a, count(*) AS n FROM (SELECT DISTINCT h, a FROM p) t
            JOIN p ON p.h = t.h AND p.a <= t.a AND t.a < p.b GROUP BY t.h, t.a) GROUP BY h)
SELECT make_timestamp(h) AS hour, count(*) AS calls, any_value(peak) AS peak, sum(b - a) / 1000000.0 AS busy_seconds
FROM p JOIN k USING (h) GROUP BY h
"""
