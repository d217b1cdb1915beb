"""Call-set operators: time conversion, distinct calls, self-calls, reciprocity, pair keys.

Every report works on *distinct calls*: the call table with its time converted
to a microsecond timestamp and exact repeats removed.  A *pair* is the
unordered pair of the two numbers, written ``lo``/``hi`` in byte order.  A pair
is *reciprocal* when each number has called the other at some time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringback.functions.pairs import pair_hi, pair_lo, sum_of_squares_key
from ringback.functions.timeconv import epoch_micros, epoch_to_timestamp, report_time_text
from ringback.sources.schemas import CALL_COLUMNS, REPORT_COLUMNS

OTHER_COLUMNS = CALL_COLUMNS[1:]


def epoch_to_timestamp_table(calls: DataFrame) -> DataFrame:
    """One row per distinct non-NULL ``idp_recieved`` with its timestamp ``ce_ts``."""
    return (
        calls.where(F.col("idp_recieved").isNotNull())
        .select("idp_recieved")
        .distinct()
        .withColumn("ce_ts", epoch_to_timestamp("idp_recieved"))
    )


def distinct_call_set(calls: DataFrame) -> DataFrame:
    """Distinct calls keyed by epoch microseconds ``us`` (NULL time stays NULL).

    Repeats over the six columns are kept once, NULL equal to NULL.  Times that
    differ below a microsecond become one row.  The aggregate combines repeats
    on the map side before the shuffle, so blocks of copies do not pile up in
    one task.
    """
    return calls.select(epoch_micros("idp_recieved").alias("us"), *OTHER_COLUMNS).distinct()


def with_ce_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("ce_ts", F.timestamp_micros("us"))


def distinct_calls(calls: DataFrame) -> DataFrame:
    """The distinct call set every report works on: ``ce_ts`` and the five other columns."""
    return with_ce_ts(distinct_call_set(calls)).select(*REPORT_COLUMNS)


def is_pair_call(calling: str = "calling_number", called: str = "called_number"):
    """True for a call between two different non-NULL numbers."""
    return F.col(calling).isNotNull() & F.col(called).isNotNull() & (F.col(calling) != F.col(called))


def drop_self_calls(calls: DataFrame) -> DataFrame:
    """Rows whose two numbers are both present and differ as exact text; repeats kept."""
    return calls.where(is_pair_call())


def reciprocal_calls(calls: DataFrame) -> DataFrame:
    """Rows between two different numbers that have each called the other at any time.

    A semi-join against the pairs that have two different callers: repeats stay
    repeats and are never multiplied by the number of reverse calls.  Each such
    pair is listed in both directions after its callers are compared, so the join
    has a shuffle of its own and adaptive execution can split a hot pair in it.
    """
    callers = calls.where(is_pair_call()).groupBy(pair_lo().alias("lo"), pair_hi().alias("hi")).agg(
        (F.min("calling_number") != F.max("calling_number")).alias("both")
    )
    directions = F.array(
        F.struct(F.col("lo").alias("calling_number"), F.col("hi").alias("called_number")),
        F.struct(F.col("hi").alias("calling_number"), F.col("lo").alias("called_number")),
    )
    pairs = callers.where("both").select(F.inline(directions))
    return calls.where(is_pair_call()).join(pairs, on=["calling_number", "called_number"], how="left_semi")


def pair_key(calls: DataFrame) -> DataFrame:
    """One row per distinct (calling, called) with both present: ``lo``, ``hi`` and ``group_num``."""
    return (
        calls.where(F.col("calling_number").isNotNull() & F.col("called_number").isNotNull())
        .select("calling_number", "called_number")
        .distinct()
        .select(
            "calling_number",
            "called_number",
            pair_lo().alias("lo"),
            pair_hi().alias("hi"),
            sum_of_squares_key().alias("group_num"),
        )
    )


def duplicate_call_report(calls: DataFrame) -> DataFrame:
    """Groups of identical call rows (NULL equal to NULL, times as exact doubles) stored twice or more."""
    return calls.groupBy(*CALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def report_times(calls: DataFrame) -> DataFrame:
    """One row per distinct non-NULL call time: ``ce_ts`` and its export text."""
    d = calls.select(epoch_micros("idp_recieved").alias("us")).where(F.col("us").isNotNull()).distinct()
    ts = F.timestamp_micros("us")
    return d.select(ts.alias("ce_ts"), report_time_text(ts).alias("text"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the call-set operators, over views named
# after the tables.  Times are compared as epoch microseconds, rounded half to
# even from the exact double.
# ---------------------------------------------------------------------------


def epoch_micros_sql(col: str) -> str:
    """DuckDB expression for :func:`ringback.functions.timeconv.epoch_micros`."""
    return (
        f"CASE WHEN {col} IS NOT NULL AND NOT isnan({col}) THEN "
        f"CAST(floor({col}) AS BIGINT) * 1000000 "
        f"+ CAST(round_even(({col} - floor({col})) * 1000000.0, 0) AS BIGINT) END"
    )


def number_as_double_sql(col: str) -> str:
    return f"CAST(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS BIGINT) END AS DOUBLE)"


def group_num_sql(a: str = "calling_number", b: str = "called_number") -> str:
    x, y = number_as_double_sql(a), number_as_double_sql(b)
    return f"({x} * {x} + {y} * {y})"


SCAN_CALLS_SQL = "SELECT * FROM call_records"

EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT idp_recieved, make_timestamp({epoch_micros_sql('idp_recieved')}) AS ce_ts
FROM (SELECT DISTINCT idp_recieved FROM call_records WHERE idp_recieved IS NOT NULL)
"""

DROP_SELF_CALLS_SQL = """
SELECT * FROM call_records
WHERE calling_number IS NOT NULL AND called_number IS NOT NULL AND calling_number <> called_number
"""

DISTINCT_CALLS_SQL = f"""
SELECT DISTINCT make_timestamp({epoch_micros_sql('idp_recieved')}) AS ce_ts, calling_number, called_number,
       event_type_bscm, service_key, ext_basic_service_code
FROM call_records
"""

PAIR_KEY_SQL = f"""
SELECT calling_number, called_number,
       least(calling_number, called_number) AS lo, greatest(calling_number, called_number) AS hi,
       {group_num_sql()} AS group_num
FROM (SELECT DISTINCT calling_number, called_number FROM call_records
      WHERE calling_number IS NOT NULL AND called_number IS NOT NULL)
"""

RECIPROCAL_CALLS_SQL = """
SELECT * FROM call_records t
WHERE calling_number <> called_number
  AND EXISTS (SELECT 1 FROM call_records r
              WHERE r.calling_number = t.called_number AND r.called_number = t.calling_number)
"""

DUPLICATE_CALLS_SQL = """
SELECT idp_recieved, calling_number, called_number, event_type_bscm, service_key, ext_basic_service_code,
       CAST(count(*) AS BIGINT) AS copies
FROM call_records GROUP BY ALL HAVING count(*) >= 2
"""

REPORT_TIMES_SQL = f"""
SELECT make_timestamp(us) AS ce_ts,
       strftime(make_timestamp(us), '%Y-%m-%d %H:%M:%S')
       || CASE WHEN us % 1000000 <> 0 THEN '.' || lpad(CAST(((us % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       || '+00:00' AS text
FROM (SELECT DISTINCT {epoch_micros_sql('idp_recieved')} AS us FROM call_records WHERE idp_recieved IS NOT NULL)
"""
