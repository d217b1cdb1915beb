"""Call setups as calls: setups signalled again, and calls that are soon followed by another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringback.functions import fields as fx
from ringback.functions.pairs import pair_hi, pair_lo
from ringback.functions.timeconv import epoch_micros
from ringback.operators import changedir, cleaning, messages
from ringback.operators.calls import is_pair_call, with_ce_ts
from ringback.operators.ordered import with_previous
from ringback.sources.schemas import CALL_COLUMNS, REPORT_COLUMNS

FRAME = ["capture_file", "frame_number"]


def repeated_setups(setups: DataFrame) -> DataFrame:
    """Setups that signal an already signalled call again, with the first setup of that call.

    Setups belong to one call when their first call references are equal and their lists of calling and dialled
    numbers are too, NULL equal to NULL.  The first is the earliest, ties by capture file, then frame number.
    Columns: ``capture_file, frame_number, first_capture_file, first_frame_number, seconds`` (since the first).
    """
    keyed = setups.select(*FRAME, "frame_time_epoch", F.get("call_reference", F.lit(0)).alias("ref"), "calling_party", "called_party_bcd")
    keyed = keyed.where("ref is not null")
    # Firsts are combined before the shuffle and joined back, so a call signalled very often is not one task.
    place = F.struct("frame_time_epoch", *FRAME)
    firsts = keyed.groupBy("ref", "calling_party", "called_party_bcd").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    s, f = keyed.alias("s"), firsts.alias("f")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("calling_party", "called_party_bcd")]
    found = s.join(f, reduce(lambda a, b: a & b, same, F.col("s.ref") == F.col("f.ref")))
    found = found.where((F.col("s.capture_file") != F.col("first.capture_file")) | (F.col("s.frame_number") != F.col("first.frame_number")))
    return found.select(
        *[F.col(f"s.{c}") for c in FRAME],
        F.col("first.capture_file").alias("first_capture_file"),
        F.col("first.frame_number").alias("first_frame_number"),
        (F.col("s.frame_time_epoch") - F.col("first.frame_time_epoch")).alias("seconds"),
    )


def setup_outcomes(setups: DataFrame) -> DataFrame:
    """What the dump line of each setup gives when it is loaded: its frame, and the columns of ``outcome_lines``."""
    lines = setups.select(*FRAME, "frame_time_epoch", messages.dump_value(setups).alias("value"), F.concat("capture_file", F.lit(".txt")).alias("source_file"))
    return cleaning.outcome_lines(lines.withColumnRenamed("frame_time_epoch", "frame_time"))


def repeated_call_setups(decoded: DataFrame, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """:func:`repeated_setups` of decoded messages, with ``flagged``: whether detection flags the setup's call.

    A setup whose line gives no call, or whose capture a load would reject, is not flagged.
    """
    setups = messages.filter_call_setup(decoded)
    outcomes = setup_outcomes(setups).where("record")
    rejected = outcomes.where("failed").select("source_file").distinct()
    calls = outcomes.join(rejected, "source_file", "left_anti").select(*FRAME, *CALL_COLUMNS)
    reported = changedir.changedir_flagged(calls, n_seconds).alias("r")
    own = with_ce_ts(calls.withColumn("us", epoch_micros("idp_recieved"))).alias("c")
    same = reduce(lambda a, b: a & b, [F.col(f"c.{c}").eqNullSafe(F.col(f"r.{c}")) for c in REPORT_COLUMNS])
    flagged = own.join(reported, same, "left_semi").select(*FRAME, F.lit(True).alias("flagged"))
    return repeated_setups(setups).join(flagged, FRAME, "left").withColumn("flagged", F.coalesce("flagged", F.lit(False)))


def callbacks_by_release_cause(decoded: DataFrame, n_seconds=changedir.DEFAULT_THRESHOLD, split_seconds=changedir.DEFAULT_SPLIT_SECONDS) -> DataFrame:
    """Per release cause of a call: ``calls``, those ``followed`` by the pair's next call within N seconds, and ``returned`` by it.

    Calls are setups with a good dump line, each call once, between two numbers that have called each other.  A
    call without a matching end-of-call report, or without a readable cause, counts under NULL.  Instead of looking ahead, every call
    reports on the one before it in its pair, so a busy pair is split over time slices like in detection.
    """
    n = changedir.threshold_seconds(n_seconds)
    setups = messages.filter_call_setup(decoded)
    good = setup_outcomes(setups).where(F.col("status") == fx.GOOD).where(is_pair_call())
    calls = good.select(*FRAME, epoch_micros("frame_time").alias("us"), "calling_number", pair_lo().alias("lo"), pair_hi().alias("hi"))
    calls = calls.join(repeated_setups(setups).select(*FRAME), FRAME, "left_anti")
    calls = calls.join(messages.setup_end_match(decoded).select(*FRAME, "cause_code"), FRAME, "left")
    order = [F.col("us").asc_nulls_last(), *FRAME]
    callers = {"first_caller": ("min", "calling_number"), "last_caller": ("max", "calling_number")}
    part = changedir.time_part(split_seconds)
    t = with_previous(calls, ["lo", "hi"], order, part, "us", "prev_us", callers, ["cause_code", "calling_number"], F.struct("us", *FRAME))
    soon = F.coalesce(changedir.gap_flag(F.col("us"), F.col("prev_us"), n), F.lit(False))
    back = soon & (F.col("calling_number") != F.col("prev_calling_number"))
    counted = F.struct(F.col("cause_code"), F.lit(1).alias("calls"), F.lit(0).alias("followed"), F.lit(0).alias("returned"))
    before = F.struct(F.col("prev_cause_code").alias("cause_code"), F.lit(0).alias("calls"), soon.cast("int").alias("followed"), back.cast("int").alias("returned"))
    told = t.where("first_caller <> last_caller").select(F.explode(F.when(soon, F.array(counted, before)).otherwise(F.array(counted))).alias("c"))
    return told.groupBy("c.cause_code").agg(*[F.sum(f"c.{c}").alias(c) for c in ("calls", "followed", "returned")])
