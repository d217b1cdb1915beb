import datetime as dt

import pytest

from ringback.operators import traffic
from ringback.sources import schemas
from tests.test_setups import A, B, C, message, table


def at(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def call_table(spark, made):
    return spark.createDataFrame([(t if t is None else float(t), a, b, 2, 2, 17) for t, a, b in made], schemas.CALLS).repartition(3)


def found(df):
    return sorted((tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()), key=str)


def test_bursts(spark):
    made = [
        (0, A, B), (10, A, C), (60, A, "d"),  # 60 seconds on is outside of the first window
        (69, A, B), (70, A, "e"),
        (5, B, A),  # before the call it would answer, which counts in A's best window
        (98, B, A), (100, C, A),  # C answers too late, B in time
        (None, A, "f"), (71, A, A), (71, A, None), (69, A, B),
    ]
    # A's window from 10 on holds C, d and B; 70 is just outside of it.
    want = [(A, at(10), 3, 1), (B, at(5), 1, 1), (C, at(100), 1, 0)]
    for split in (600, 7):
        assert found(traffic.calling_bursts(call_table(spark, made), 60, 80, split)) == sorted(want, key=str)
    assert traffic.calling_bursts(call_table(spark, made[:1]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        traffic.calling_bursts(call_table(spark, made), 0)


def test_calls_of_one_instant_count_together_and_take_two_steps_each(spark, monkeypatch):
    steps, run = [], traffic.with_running_sum
    monkeypatch.setattr(traffic, "with_running_sum", lambda df, *more: steps.append(df.count()) or run(df, *more))
    made = [(5, A, B), (5, A, C), (5, A, "d"), (20, A, B), (20, A, "e"), (70, A, "f")]
    assert found(traffic.calling_bursts(call_table(spark, made), 60, 80)) == [(A, at(5), 4, 0)]
    assert steps == [2 * len(made)]


def test_nobody_calls_back_within_zero_seconds(spark):
    got = traffic.calling_bursts(call_table(spark, [(0, A, B), (0, B, A)]), 60, 0)
    assert found(got) == [(A, at(0), 1, 0), (B, at(0), 1, 0)]


def test_hourly_traffic(spark):
    made = [
        message("a", 1, 3000, A, B, "r1"), message("a", 2, 7300, A, B, "r1", end="80:90"),  # runs in three hours
        message("a", 3, 3100, A, B, "r1"),  # signalled again
        message("a", 4, 3000, A, C, "r2"), message("a", 5, 3010, A, C, "r2", end="80:90"),
        message("a", 6, 3010, A, C, "r3"), message("a", 7, 3600, A, C, "r3", end="80:90"),  # starts as the other ends
        message("a", 8, 50, A, C, "r4"), message("a", 9, 50, A, C, "r4", end="80:90"),  # no length
        message("b", 1, 60, A, C, "r5"), message("b", 2, 60, A, C, None),  # no end
    ]
    want = [(at(0), 3, 2, 600.0 + 10 + 590), (at(3600), 1, 1, 3600.0), (at(7200), 1, 1, 100.0)]
    for split in (60, 3600):
        assert found(traffic.hourly_traffic(table(spark, made), split)) == want
    assert traffic.hourly_traffic(table(spark, made).limit(0)).count() == 0
