"""Stream results equal the batch reports after every batch, with late rows and restarts."""

import os

import pytest

from ringback.operators import changedir
from ringback.sources import schemas
from ringback.streaming import calls as call_streams

A, B, C = "79160000001", "79260000002", "79030000003"
T0 = 1700000000.0

# Made-up batches of call records: the pair A-B only becomes reciprocal in the third batch,
# a call arrives a day late, and a duplicate arrives twice.
BATCHES = [
    [(T0, A, B), (T0 + 30, A, B), (T0 + 100, A, C), (T0 + 130, C, A)],
    [(T0 + 5000, A, B), (T0 + 100, A, C), (T0 + 160, C, A)],
    [(T0 + 40, B, A), (T0 + 86400, A, B)],
    [(T0 + 20, B, A), (T0 + 86401, B, A), (None, B, A)],
]


def _rows(batch):
    return [(t, a, b, 2, 2, 17) for t, a, b in batch]


def _keys(df):
    return sorted(tuple(r) for r in df.collect())


def test_flagged_stream_matches_batch_after_each_batch(spark, tmp_path):
    watch, ck = str(tmp_path / "watch"), str(tmp_path / "ck")
    state = call_streams.FlaggedCallState(str(tmp_path / "state"), n_seconds=60)
    seen = []
    for i, batch in enumerate(BATCHES):
        spark.createDataFrame(_rows(batch), schemas.CALLS).coalesce(1).write.parquet(os.path.join(watch, f"b{i}"))
        seen += _rows(batch)
        stream = call_streams.call_stream(spark, os.path.join(watch, "*"))
        # A fresh start each time resumes from the checkpoint: only the new file is read.
        call_streams.start_flagged_stream(spark, stream, state, ck).awaitTermination()
        want = changedir.changedir_flagged(spark.createDataFrame(seen, schemas.CALLS), 60)
        assert _keys(state.current_flagged(spark)) == _keys(want), f"after batch {i}"
    count = call_streams.flagged_count(state, spark).collect()[0].flagged
    assert count == len(_keys(want)) > 0


@pytest.mark.parametrize("broken", ["planned", "flagged", "touched"])
def test_flagged_calls_stay_right_when_a_batch_breaks_off(spark, tmp_path, monkeypatch, broken):
    state = call_streams.FlaggedCallState(str(tmp_path / "state"), n_seconds=60)
    batches = [spark.createDataFrame(_rows(b), schemas.CALLS) for b in BATCHES]
    for i in range(2):
        state.process_batch(batches[i], i)
    before = _keys(state.current_flagged(spark))
    assert before
    with monkeypatch.context() as m:
        m.setattr(state, broken, None)  # writing this table fails
        with pytest.raises(Exception):
            state.process_batch(batches[2].unionByName(batches[3]), 2)
    assert _keys(state.current_flagged(spark)) == before
    state.process_batch(batches[2].unionByName(batches[3]), 2)
    everything = spark.createDataFrame([r for b in BATCHES for r in _rows(b)], schemas.CALLS)
    assert _keys(state.current_flagged(spark)) == _keys(changedir.changedir_flagged(everything, 60))


def test_a_batch_removes_repeats_only_among_the_calls_it_looks_at(spark, tmp_path, monkeypatch):
    looked_at, distinct = [], call_streams.distinct_call_set
    monkeypatch.setattr(call_streams, "distinct_call_set", lambda df: looked_at.append(df.count()) or distinct(df))
    state = call_streams.FlaggedCallState(str(tmp_path / "state"), n_seconds=60)
    old = [(T0 + 500 * i, A, C) for i in range(40)] + [(T0, A, B), (T0 + 5, B, A), (T0 + 5, B, A)]
    for i, batch in enumerate([old, [(T0 + 9000, A, B), (T0 + 9001, C, "x")]]):
        state.process_batch(spark.createDataFrame(_rows(batch), schemas.CALLS), i)
    assert looked_at == [3, 1]
    assert state.current_flagged(spark).count() == 1


def test_hourly_volume_counts_late_rows(spark, tmp_path):
    watch, ck, out = str(tmp_path / "watch"), str(tmp_path / "ck"), str(tmp_path / "out")
    for i, batch in enumerate(BATCHES):
        spark.createDataFrame(_rows(batch), schemas.CALLS).coalesce(1).write.parquet(os.path.join(watch, f"b{i}"))
        stream = call_streams.call_stream(spark, os.path.join(watch, "*"))
        for q in call_streams.start_hourly_volume(spark, stream, out, ck):
            q.awaitTermination()
            state = q.lastProgress["stateOperators"][-1]["customMetrics"]
            assert any(name.startswith("rocksdb") for name in state)  # on disk, not in memory
    got = {r.hour.isoformat(): (r.rows, r.callers) for r in call_streams.read_hourly_volume(spark, out).collect()}
    assert got == {
        "2023-11-14T22:00:00": (8, 3),
        "2023-11-14T23:00:00": (1, 1),
        "2023-11-15T22:00:00": (2, 2),
    }


def _message(capture, frame, t, setup=True):
    return (
        capture, frame, t, ["79160000001"], None, ["89260000002"], [2], [2], [0 if setup else 44], None, [17],
        ["1234567890123"], None, None,
    )


def _written_dumps(spark, state):
    """Lines of every recorded dump file; fails if one is not there."""
    found = {}
    for r in state.written_dumps(spark).collect():
        with open(os.path.join(r.folder.replace("file:", ""), f"{r.capture_file}.txt")) as f:
            found[r.capture_file] = f.read().splitlines()
    return found
