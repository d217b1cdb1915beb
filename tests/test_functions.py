"""Hand-worked cases for number normalisation, release causes, line parsing and time text."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ringback.functions import fields as fx
from ringback.functions.numbers import normalize_number, normalize_outcome
from ringback.functions.release import release_cause_code, release_status
from ringback.functions.timeconv import epoch_micros, report_time_text
from ringback.operators import cleaning

NUMBER_CASES = [
    ("79160000001", "79160000001", "no_need"),
    ("89160000001", "79160000001", "normalized"),
    ("9160000001", "79160000001", "normalized"),
    ("79160000001F", "79160000001", "no_need"),
    ("89160000001F", "79160000001", "normalized"),
    ("9160000001F", "79160000001", "normalized"),
    ("8916000000", "78916000000", "normalized"),
    ("12025550123", "12025550123", "no_need"),
    ("7916000000A", "7916000000A", "no_need"),
    ("9160000001FF", "9160000001F", "no_need"),
    ("7777777777", "77777777777", "normalized"),
    ("79160000001f", "77777777777", "bad"),
    ("+79160000001", "77777777777", "bad"),
    ("112", "77777777777", "bad"),
    ("F", "77777777777", "bad"),
    ("", "77777777777", "bad"),
    # Full-width digits take three bytes each, so this is too long.
    ("７９１６０００００１", "77777777777", "bad"),
]


def test_normalize_numbers(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in NUMBER_CASES], "raw string")
    got = {r.raw: (r.n, r.o) for r in df.select("raw", normalize_number("raw").alias("n"), normalize_outcome("raw").alias("o")).collect()}
    for raw, norm, outcome in NUMBER_CASES:
        assert got[raw] == (norm, outcome), raw


RELEASE_CASES = [
    ("80:90", 16, "ok"),
    ("80:9f", 31, "ok"),
    ("80:FF", 127, "ok"),
    ("02:10:aa", 16, "ok"),
    ("80:", 0, "empty"),
    ("80", None, "malformed"),
    ("80:zz", None, "malformed"),
    ("80:9z", None, "malformed"),
    ("80:1ff", 127, "ok"),
]


def test_release_causes(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in RELEASE_CASES], "raw string")
    got = {
        r.raw: (r.c, r.s)
        for r in df.select("raw", release_cause_code("raw").alias("c"), release_status("raw").alias("s")).collect()
    }
    for raw, code, status in RELEASE_CASES:
        assert got[raw] == (code, status), raw


# Ten made-up dump lines covering every line status (invented numbers and times).
DUMP_LINES = [
    "1700000000.000000000,79160000001,89260000002,2,2,17",
    "1700000060.250000000,9260000002,79160000001F,2,2,17",
    "  1700000120.000000000,89160000001F,112,2,2,17\t\r",
    "1700000180.000000000,79160000001,,2,2,17",
    "1700000240.000000000,79160000001,79260000002,2,2,",
    "1700000300.000000000,79160000001,79260000002,79030000003,2,2,17",
    "1700000360.000000000,79160000001,79850000004,79260000002,79030000003,2,2,17",
    "1700000420.000000000,79160000001,79260000002",
    "",
    "1,2,3,4,5,6,7,8,9",
]


def _lines(spark, values, name="dump0.txt"):
    return spark.createDataFrame([(v, name) for v in values], "value string, source_file string")


def test_line_counters(spark):
    c = cleaning.ingest_counters(_lines(spark, DUMP_LINES)).collect()[0].asDict()
    assert c == {
        "source_file": "dump0.txt",
        "good_record": 3,
        "bad_record_too_short": 2,
        "bad_record_too_long": 3,
        "surplus_fields": 2,
        "normalized_numbers": 3,
        "no_need_normalization": 2,
        "bad_numbers": 1,
        "bad_release_code": 0,
    }


def test_clean_records_and_repair(spark):
    lines = _lines(spark, DUMP_LINES)
    recs = sorted(r.record for r in cleaning.clean_records(lines).collect())
    assert recs == sorted(
        [
            "1700000000.000000000,79160000001,79260000002,2,2,17",
            "1700000060.250000000,79260000002,79160000001,2,2,17",
            "1700000120.000000000,79160000001,77777777777,2,2,17",
        ]
    )
    repaired = sorted(r.record for r in cleaning.clean_records(lines, repair=True).collect())
    assert len(repaired) == 5
    assert "1700000300.000000000,79160000001,79260000002,2,2,17" in repaired
    assert "1700000360.000000000,79160000001,79260000002,2,2,17" in repaired
    # Repair changes which lines become records, never the counters.
    with_repair = cleaning.file_stats(lines, repair=True).collect()[0].asDict()
    without = cleaning.file_stats(lines, repair=False).collect()[0].asDict()
    assert with_repair.pop("records") == 5 and without.pop("records") == 3
    assert with_repair == without


def test_split_keeps_inner_spaces_and_no_break_space(spark):
    # A made-up line with a no-break space in front and a trailing CR.
    df = _lines(spark, [" 1,2,3,4,5,6\r"])
    r = cleaning.split_fields(df).collect()[0]
    assert r.fields == [" 1", "2", "3", "4", "5", "6"]
    assert cleaning.classify_lines(df).collect()[0].status == "good"


def test_typing_rejects_whole_file(spark):
    # Made-up dump lines: b.txt has a service key that does not fit a smallint.
    ok = [("1700000000.5,79160000001,79260000002,2,2,17", "a.txt"), ("\\N,79160000001,79260000002,\\N,2,17", "a.txt")]
    bad = [("1700000000.5,79160000001,79260000002,2,2,17", "b.txt"), ("1700000001,79160000001,79260000002,2,40000,17", "b.txt")]
    lines = spark.createDataFrame(ok + bad, "value string, source_file string")
    loaded = cleaning.load_typed_calls(lines).collect()
    assert {r.source_file for r in loaded} == {"a.txt"}
    assert sorted((r.idp_recieved is None, r.event_type_bscm) for r in loaded) == [(False, 2), (True, None)]
    rej = cleaning.rejected_dump_files(lines).collect()
    assert [(r.source_file, r.failed_records, r.good_records) for r in rej] == [("b.txt", 1, 2)]
    reasons = sorted(r.reason for r in cleaning.quarantine_bad_lines(lines).collect())
    assert reasons == ["file_rejected", "type_error"]


@pytest.mark.parametrize("text,ok", [("1.5", True), ("1e5", True), ("-2.", True), ("1d", False), ("abc", False), ("1e400", False)])
def test_epoch_typing(spark, text, ok):
    r = spark.createDataFrame([(text,)], "t string").select(fx.epoch_fails("t").alias("f")).collect()[0]
    assert r.f is (not ok)


def test_epoch_rounding_never_truncates(spark):
    df = spark.createDataFrame([(0.9999996,), (1700000000.0000005,), (1.5e-6,), (None,)], "x double")
    got = [r.us for r in df.select(epoch_micros("x").alias("us")).collect()]
    assert got[0] == 1_000_000
    assert got[3] is None
    # 1.5 microseconds is not exact in binary; the double lies just above, so it rounds up.
    assert got[2] == 2


def test_report_time_text(spark):
    df = spark.createDataFrame([(1700000060.0,), (1700003719.5,)], "x double")
    df = df.select(F.timestamp_micros(epoch_micros("x")).alias("t"))
    got = [r.s for r in df.select(report_time_text("t").alias("s")).collect()]
    assert got == ["2023-11-14 22:14:20+00:00", "2023-11-14 23:15:19.500000+00:00"]


def test_times_print_in_utc_whatever_the_session_zone(spark):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    spark.conf.set(key, "America/New_York")
    try:
        df = spark.createDataFrame([(1700000060.0,)], "x double").select(F.timestamp_micros(epoch_micros("x")).alias("t"))
        assert df.select(report_time_text("t").alias("s")).collect()[0].s == "2023-11-14 22:14:20+00:00"
    finally:
        spark.conf.set(key, before)


def test_late_dump_lines(spark):
    # Made-up file: five lines a minute apart and one a day older.
    t0 = 1700000000
    values = [f"{t0 + 60 * i}.000000000,79160000001,79260000002,2,2,17" for i in range(5)]
    values.append(f"{t0 - 86400}.000000000,79160000001,79260000002,2,2,17")
    late = cleaning.late_dump_lines(_lines(spark, values)).collect()
    # The median of the six times is the third smallest, t0 + 60.
    assert [(r.value, r.behind_seconds) for r in late] == [(values[-1], 86400.0 + 60.0)]


def test_fields_of_a_line_are_looked_at_once(spark):
    lines = spark.createDataFrame([("1,79160000001,9160000002,2,2,17", "a.txt")], "value string, source_file string")
    counted = cleaning.ingest_counters(lines)._jdf.queryExecution().optimizedPlan().toString()
    typed = cleaning.outcome_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < counted.count("octet_length") <= 6
    assert 0 < typed.count("RLIKE") <= 5
