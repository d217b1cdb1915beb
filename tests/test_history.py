import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from ringback.operators import changedir, history
from ringback.plans import layout, load
from ringback.sources import schemas

NUMBERS = ["79160000001", "79260000002", "79030000003"]
CUTOFF = dt.datetime(1970, 1, 1, 0, 10)


def made_calls(n, seed=4):
    """Made-up calls in the first 20 minutes of the epoch, with repeats, missing values and equal times."""
    rng = random.Random(seed)
    return [
        (rng.choice([None, *[float(rng.randrange(1200)) for _ in range(12)]]), rng.choice([*NUMBERS, None]), rng.choice(NUMBERS), rng.choice([2, None]), 2, rng.choice([16, 17]))
        for _ in range(n)
    ]


def flagged(calls, n=60):
    return {tuple(r) for r in changedir.changedir_flagged(calls, n).collect()}


def test_timeline_gives_the_flags_of_every_moment(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [(*c, f"f{i % 7}", i % 7 % 3) for i, c in enumerate(made_calls(120))]
    stored = spark.createDataFrame(rows, schemas.LOADED_CALLS).repartition(3)
    moments = {f"f{i}": start + dt.timedelta(days=(i * 3) % 5) for i in range(6)}  # the load of f6 was never recorded
    made = [(f, int(f[1]) % 3, t) for f, t in moments.items()]
    ledger = spark.createDataFrame([*made, made[0], ("f1", 9, start)], schemas.LEDGER)
    for n, split in ((60, 60), (60, 7), (1, 60)):
        got = [tuple(r) for r in history.flag_timeline(stored, ledger, n, split).collect()]
        assert all(r[6] <= r[7] and (r[8] is None or r[7] <= r[8]) for r in got)
        for t in sorted(set(moments.values())):
            then = stored.where(stored.source_file.isin([f for f, m in moments.items() if m <= t]))
            assert {r[:6] for r in got if r[8] is not None and r[8] <= t} == flagged(then, n)
            assert {r[:6] for r in got if r[7] <= t} == {tuple(r)[:6] for r in changedir.changedir_annotated(then, n).collect()}
    assert {r.flagged_at for r in history.flag_timeline(stored, ledger, 0).collect()} == {None}
    assert history.flag_timeline(stored.limit(0), ledger).count() == 0


def test_retired_calls_change_no_later_flag(spark):
    calls = spark.createDataFrame(made_calls(200), schemas.CALLS).repartition(3)
    more = spark.createDataFrame([(601.0, NUMBERS[1], NUMBERS[0], 2, 2, 17), (602.0, NUMBERS[2], NUMBERS[1], 2, 2, 17)], schemas.CALLS)
    placed = history.with_place(calls, CUTOFF)
    kept = placed.where("place <> 'archived'").drop("place")
    assert placed.count() == calls.count() and kept.count() < calls.count()
    late = lambda rows: {r for r in rows if r[0] >= dt.datetime.fromtimestamp(600)}
    for n in (30, 600):
        assert late(flagged(kept, n)) == late(flagged(calls, n))
        assert late(flagged(kept.unionByName(more), n)) == late(flagged(calls.unionByName(more), n))
    assert history.with_place(kept, CUTOFF).where("place = 'archived'").count() == 0


def test_of_witnesses_at_one_instant_the_last_codes_stay(spark):
    a, b, _ = NUMBERS
    made = [(5.0, a, b, 2, 2, 17), (5.0, a, b, None, 2, 16), (4.0, a, b, None, None, None), (5.0, b, b, 2, 2, 17), (600.0, a, b, 2, 2, 17), (None, a, b, 2, 2, 17), (5.0, a, None, 2, 2, 17)]
    got = history.distinct_places(history.with_place(spark.createDataFrame(made, schemas.CALLS), CUTOFF)).collect()
    places = {(r.ce_ts and r.ce_ts.second, r.calling_number, r.called_number, r.event_type_bscm): r.place for r in got}
    assert places == {
        (5, a, b, 2): "archived", (5, a, b, None): "witness", (4, a, b, None): "archived", (5, b, b, 2): "archived",
        (0, a, b, 2): "live", (None, a, b, 2): "live", (5, a, None, 2): "archived",
    }


def test_retiring_survives_a_crash(spark, tmp_path, monkeypatch):
    store = load.CallStore(str(tmp_path / "store"))
    calls = spark.createDataFrame(made_calls(80), schemas.CALLS)
    load.seed_base_calls(calls, store)
    everything = sorted(map(tuple, calls.collect()), key=str)
    with monkeypatch.context() as m:
        m.setattr(load, "_switch_version", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError, match="lost"):
            load.retire_old_calls(spark, store, CUTOFF)
    assert load.read_call_table(spark, store).count() == 80 and load.read_archive(spark, store).count() == 0
    for _ in range(2):
        load.retire_old_calls(spark, store, CUTOFF)
        now, gone = load.read_call_table(spark, store), load.read_archive(spark, store).select(*schemas.CALL_COLUMNS)
        assert 0 < gone.count() < 80
        assert sorted(map(tuple, now.unionByName(gone).collect()), key=str) == everything


def test_lookup_reads_only_files_with_the_number(spark, tmp_path):
    path = str(tmp_path / "by-number")
    others = [(float(i), f"7900000{i:04}", f"7901000{i:04}", 2, 2, 17) for i in range(400)]
    calls = spark.createDataFrame(made_calls(100) + others, schemas.CALLS)
    layout.store_by_number(calls, path, 60, files=8)
    asked = ["89160000001", "9260000002F", "79160000001", "12", "79999999999", None]
    found, report = layout.subscriber_history(spark, path, asked)
    rows, flags = found.collect(), flagged(calls)
    want = {(n, *r[1:]) for n in NUMBERS[:2] for r in map(tuple, calls.collect()) if n in r[1:3]}
    assert {(r.number, *r[2:7]) for r in rows} == want and len(rows) == len(set(rows))
    assert all(r.placed == (r.calling_number == r.number) and r.flagged == (tuple(r)[1:7] in flags) for r in rows)
    assert {r.given: (r.number, r.outcome) for r in report.collect()} == {
        "89160000001": (NUMBERS[0], "found"), "79160000001": (NUMBERS[0], "found"), "9260000002F": (NUMBERS[1], "found"),
        "12": (None, "malformed"), "79999999999": ("79999999999", "no calls"), None: (None, "malformed"),
    }
    ranges = [pq.ParquetFile(f).metadata.row_group(0).column(0).statistics for f in (tmp_path / "by-number").glob("*.parquet")]
    assert len(ranges) > 4 and sum(s.min <= NUMBERS[0] <= s.max for s in ranges) <= len(ranges) // 2
    assert layout.subscriber_history(spark, path, [])[0].count() == 0
