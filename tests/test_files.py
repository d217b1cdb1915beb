"""Loads, reloads, streams and exports against real files in fresh folders."""

import os

import pytest
from pyspark.sql import functions as F

from ringback.operators import changedir, cleaning
from ringback.operators.calls import distinct_calls
from ringback.plans import exports, layout, load
from ringback.sources import dumps, schemas
from ringback.streaming import ingest

# Made-up dump files: two clean ones, one with a service key that does not fit a smallint.
GOOD_A = [
    "1700000000.000000000,79160000001,89260000002,2,2,17",
    "1700000060.250000000,9260000002,79160000001F,2,2,17",
    "",
    "1700000070.000000000,79160000001,,2,2,17",
]
GOOD_B = ["1700000100.000000000,79030000003,79850000004,2,2,18", "1700000160.000000000,79850000004,79030000003,2,2,18"]
BAD_C = ["1700000200.000000000,79030000003,79850000004,2,2,18", "1700000260.000000000,79850000004,79030000003,2,40000,18"]


def write_dump(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def visible(spark, store):
    return load.read_call_table(spark, store, with_source=True)


def test_scan_text_lines_keeps_bytes(spark, tmp_path):
    # Made-up lines: trailing CR, surrounding spaces, a blank line and a no-break space.
    lines = ["a,b\r", "  c ", "", " d"]
    write_dump(str(tmp_path), "x.txt", lines)
    write_dump(str(tmp_path), "x.txt.part", ["unfinished"])
    write_dump(str(tmp_path / "retry"), "y.txt", ["in a subfolder"])
    got = [(r.value, r.source_file) for r in dumps.scan_text_lines(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted((v, "x.txt") for v in lines)


def test_load_once_add_reject_and_reload(spark, tmp_path):
    src = str(tmp_path / "dumps")
    write_dump(src, "a.txt", GOOD_A)
    write_dump(src, "c.txt", BAD_C)
    store = load.CallStore(str(tmp_path / "store"))

    first = load.load_dump_files(spark, dumps.scan_text_lines(spark, src), store)
    assert [r.source_file for r in first.loaded_files(spark).collect()] == ["a.txt"]
    assert [tuple(r) for r in first.rejected_files(spark).collect()] == [
        ("c.txt", "value does not fit its column type", 1, 2)
    ]
    assert visible(spark, store).count() == 2
    assert {r.source_file for r in load.read_ledger(spark, store).collect()} == {"a.txt"}
    counters = {r.source_file: r.good_record for r in first.counters(spark).collect()}
    assert counters == {"a.txt": 2, "c.txt": 2}
    lines = dumps.scan_text_lines(spark, src)
    want = cleaning.ingest_counters_total(lines).drop("files").first().asDict()
    assert first.totals == {**want, "records": 4, "failed_records": 1}
    held = sorted((r.source_file, r.reason) for r in first.quarantined(spark).collect())
    assert held == [("a.txt", "too_long"), ("a.txt", "too_short"), ("c.txt", "file_rejected"), ("c.txt", "type_error")]

    # A second run over the same folder loads nothing new; the rejected file is tried again and rejected.
    second = load.load_dump_files(spark, dumps.scan_text_lines(spark, src), store)
    assert second.loaded_files(spark).count() == 0
    assert [r.source_file for r in second.rejected_files(spark).collect()] == ["c.txt"]
    assert visible(spark, store).count() == 2

    write_dump(src, "b.txt", GOOD_B)
    third = load.load_dump_files(spark, dumps.scan_text_lines(spark, src), store)
    assert [r.source_file for r in third.loaded_files(spark).collect()] == ["b.txt"]
    assert sorted(r.source_file for r in visible(spark, store).collect()) == ["a.txt", "a.txt", "b.txt", "b.txt"]

    # A forced reload, twice, replaces a file's rows instead of adding to them.
    lines = dumps.scan_text_lines(spark, src)
    res = load.force_reload(spark, lines, store, ["a.txt", "missing.txt"])
    load.force_reload(spark, lines, store, ["a.txt"])
    assert res.missing_files == ("missing.txt",)
    assert visible(spark, store).where(F.col("source_file") == "a.txt").count() == 2
    counters = spark.read.parquet(store.counters).where(F.col("source_file") == "a.txt")
    assert {r.good_record for r in counters.collect()} == {2}


def test_rows_without_ledger_are_invisible(spark, tmp_path):
    src = str(tmp_path / "dumps")
    write_dump(src, "a.txt", GOOD_A)
    store = load.CallStore(str(tmp_path / "store"))
    lines = dumps.scan_text_lines(spark, src)
    # A crash after writing rows but before the ledger: rows exist, no ledger entry.
    cleaning.load_typed_calls(lines).withColumn("load_id", F.lit(7).cast("long")).write.partitionBy("load_id").parquet(
        store.calls
    )
    assert visible(spark, store).count() == 0
    load.load_dump_files(spark, lines, store)
    assert visible(spark, store).count() == 2


def test_no_input_fails(spark, tmp_path):
    empty = spark.createDataFrame([], schemas.DUMP_LINES)
    with pytest.raises(dumps.NoInputFiles):
        load.load_dump_files(spark, empty, load.CallStore(str(tmp_path / "store")))


def test_stream_equals_batch_after_restart(spark, tmp_path):
    watch, ck = str(tmp_path / "watch"), str(tmp_path / "ck")
    store = load.CallStore(str(tmp_path / "store"))
    write_dump(watch, "a.txt", GOOD_A)
    ingest.start_dump_ingest(spark, watch, store, ck, max_files_per_batch=1).awaitTermination()
    write_dump(watch, "b.txt", GOOD_B)
    write_dump(watch, "c.txt", BAD_C)
    ingest.start_dump_ingest(spark, watch, store, ck, max_files_per_batch=1).awaitTermination()
    # Restarting with nothing new changes nothing.
    ingest.start_dump_ingest(spark, watch, store, ck).awaitTermination()
    got = sorted(tuple(r) for r in visible(spark, store).collect())

    batch_store = load.CallStore(str(tmp_path / "batch"))
    load.load_dump_files(spark, dumps.scan_text_lines(spark, watch), batch_store)
    want = sorted(tuple(r) for r in visible(spark, batch_store).collect())
    assert got == want and len(got) == 4


def test_export_round_trip(spark, tmp_path):
    rows = [(1700000000.0, "79160000001", "79260000002", 2, 2, 17), (1700000060.5, "79260000002", "79160000001", None, 2, 17)]
    calls = spark.createDataFrame(rows + rows, schemas.CALLS)
    report = distinct_calls(calls)
    out = str(tmp_path / "export")
    exports.export_report_csv(report, out, sort=True)
    back = sorted(r.line for r in exports.read_export(spark, out).collect())
    assert back == [
        "2023-11-14 22:13:20+00:00,79160000001,79260000002,2,2,17",
        "2023-11-14 22:14:20.500000+00:00,79260000002,79160000001,None,2,17",
    ]
    flagged_out = str(tmp_path / "flagged")
    exports.export_report_csv(changedir.changedir_flagged(calls), flagged_out)
    assert [r.line for r in exports.read_export(spark, flagged_out).collect()] == [back[1]]


def test_list_dump_dir_takes_finished_dumps_only(spark, tmp_path):
    folder = tmp_path / "incoming"
    (folder / "retry").mkdir(parents=True)
    for name in ["a.txt", "b.txt", ".a.txt", "c.txt.part", "d.pcap", "_tmp.txt"]:
        (folder / name).write_text("")
    (folder / "retry" / "e.txt").write_text("")
    listing = dumps.list_dump_dir(spark, str(folder), suffix=".txt")
    taken = dumps.scan_dump_dir(listing, directory=str(folder))
    assert sorted(r.source_file for r in taken.collect()) == ["a.txt", "b.txt"]
    with pytest.raises(dumps.NoInputFiles):
        dumps.scan_dump_dir(listing, directory=str(folder), suffix=".csv")


def test_cluster_by_pair_writes_analysed_table(spark, tmp_path):
    # Made-up calls: one hot pair and a few others, plus a row with a missing number.
    rows = [(1700000000.0 + i, "79160000001", "79260000002", 2, 2, 17) for i in range(300)]
    rows += [(1700000000.0, "79030000003", "79850000004", 2, 2, 17), (1700000001.0, None, "79850000004", 2, 2, 17)]
    calls = spark.createDataFrame(rows, schemas.CALLS)
    path = str(tmp_path / "by_pair")
    table = layout.cluster_by_pair(spark, calls, "calls_by_pair_test", path, files=4)
    assert table.count() == 302
    assert table.where("lo IS NULL").count() == 1
    stats = [r for r in spark.sql("DESCRIBE TABLE EXTENDED calls_by_pair_test").collect() if r.col_name == "Statistics"]
    assert stats and "302 rows" in stats[0].data_type
    data_files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(data_files) > 1


def test_stream_takes_finished_dumps_only(spark, tmp_path):
    # Made-up folder with an unfinished and an undecoded file next to a dump.
    from ringback.streaming.ingest import dump_line_stream

    watch = tmp_path / "incoming"
    watch.mkdir()
    for name in ("a.txt", "a.txt.part", "x.pcap"):
        (watch / name).write_text("one\n")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    dump_line_stream(spark, str(watch)).writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out).awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("one", "a.txt")]


def test_current_load_has_the_largest_id_whatever_the_clock_says(spark, tmp_path):
    import datetime

    from pyspark.sql import functions as F

    from ringback.plans import load

    store = load.CallStore(str(tmp_path / "store"))
    lines = spark.createDataFrame([("1772500000.5,79000000001,79000000002,2,1,17", "f.txt")], "value string, source_file string")
    load.load_dump_files(spark, lines, store)
    ahead = load.read_ledger(spark, store).withColumn("loaded_at", F.lit(datetime.datetime(2100, 1, 1)))
    load.append_ledger(ahead, store)
    load.force_reload(spark, lines, store, ["f.txt"])
    assert load.read_call_table(spark, store).count() == 1


def test_directory_load_records_empty_files(spark, tmp_path):
    src = str(tmp_path / "dumps")
    for name, lines in {"a.txt": GOOD_A, "c.txt": BAD_C, "empty.txt": [], "blank.txt": [""], "x.part": GOOD_B}.items():
        write_dump(src, name, lines)
    store = load.CallStore(str(tmp_path / "store"))
    listing = spark.createDataFrame([(n, dumps.DEFAULT_DIRECTORY, None) for n in os.listdir(src)], schemas.DUMP_FILES)
    run = lambda: sorted(map(tuple, load.load_dump_directory(spark, listing, dumps.scan_text_lines(spark, src), store).collect()))
    assert run() == [("a.txt", "loaded", 4, 2), ("blank.txt", "loaded", 1, 0), ("c.txt", "rejected", 2, 0), ("empty.txt", "loaded", 0, 0)]
    assert run() == [("a.txt", "skipped", 4, 0), ("blank.txt", "skipped", 1, 0), ("c.txt", "rejected", 2, 0), ("empty.txt", "skipped", 0, 0)]
    assert visible(spark, store).count() == 2
    with pytest.raises(dumps.NoInputFiles):
        load.load_dump_directory(spark, listing.limit(0), dumps.scan_text_lines(spark, src), store)


def test_compaction_drops_hidden_rows_and_survives_a_crash(spark, tmp_path, monkeypatch):
    src = str(tmp_path / "dumps")
    write_dump(src, "a.txt", GOOD_A)
    write_dump(src, "b.txt", GOOD_B)
    store, lines = load.CallStore(str(tmp_path / "store")), dumps.scan_text_lines(spark, src)
    load.seed_base_calls(spark.createDataFrame([(1.5, "1", "2", None, 2, 3)], schemas.CALLS), store)
    load.load_dump_files(spark, lines, store)
    load.force_reload(spark, lines, store, ["a.txt"])
    with monkeypatch.context() as m:  # a load that breaks off before its ledger rows
        m.setattr(load, "append_ledger", lambda *_: None)
        load.force_reload(spark, lines, store, ["b.txt"])
    rows = lambda df: sorted(map(str, df.collect()))
    seen, stored = rows(visible(spark, store)), rows(load.read_stored_calls(spark, store))
    assert (len(seen), len(stored)) == (5, 9)

    def crash(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m:
        m.setattr(load, "_switch_version", crash)
        with pytest.raises(RuntimeError):
            load.compact_call_store(spark, store)
    assert rows(load.read_stored_calls(spark, store)) == stored
    for _ in range(2):
        load.compact_call_store(spark, store)
        assert rows(visible(spark, store)) == seen and load.read_stored_calls(spark, store).count() == 5
    load.force_reload(spark, lines, store, ["b.txt"])  # loads go on in the new table
    assert len(rows(visible(spark, store))) == 5 and load.read_stored_calls(spark, store).count() == 7
