"""Ledger reading: latest load per file, ties, repeated rows and forced reloads."""

import datetime as dt

from ringback.sources import dumps, schemas

T = dt.datetime(2026, 3, 4, 19, 44, 56)


def test_latest_load_and_plan(spark):
    # Made-up ledger: a file loaded twice, a tie on loaded_at, a repeated row, an old file no longer listed.
    ledger = spark.createDataFrame(
        [
            ("a.txt", 10, T),
            ("a.txt", 12, T + dt.timedelta(days=1)),
            ("b.txt", 20, T),
            ("b.txt", 21, T),
            ("b.txt", 21, T),
            ("old.txt", 5, T),
        ],
        schemas.LEDGER,
    )
    latest = {r.source_file: (r.last_load_id, r.loads) for r in dumps.ledger_latest_loads(ledger).collect()}
    assert latest == {"a.txt": (12, 2), "b.txt": (21, 2), "old.txt": (5, 1)}

    lines = spark.createDataFrame([("x", "a.txt"), ("y", "b.txt"), ("z", "c.txt")], schemas.DUMP_LINES)
    plan = {r.source_file: (r.loaded, r.last_load_id, r.action) for r in dumps.load_plan(lines, ledger, ["b.txt"]).collect()}
    assert plan == {"a.txt": (True, 12, "skip"), "b.txt": (True, 21, "load"), "c.txt": (False, None, "load")}


def test_pending_files(spark):
    files = spark.createDataFrame(
        [
            ("a.txt", "/data/dumps/incoming", T),
            ("b.txt", "/data/dumps/incoming", T),
            ("c.txt", "/data/dumps/incoming/retry", T),
            (".b.txt", "/data/dumps/incoming", T),
        ],
        schemas.DUMP_FILES,
    )
    ledger = spark.createDataFrame([("a.txt", 1, T)], schemas.LEDGER)
    lines = spark.createDataFrame([("x", "a.txt")], schemas.DUMP_LINES)
    got = [(r.source_file, r.lines) for r in dumps.pending_dump_files(files, ledger, lines).collect()]
    assert got == [("b.txt", 0)]
