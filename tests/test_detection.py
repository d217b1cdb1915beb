"""The change-of-direction rule on hand-worked cases, a brute-force model and invariants."""

import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringback.operators import changedir as cd
from ringback.operators.calls import OTHER_COLUMNS, distinct_call_set, distinct_calls
from ringback.plans.exports import report_lines
from ringback.sources import schemas

A, B, C, D = "79160000001", "79260000002", "79030000003", "79850000004"
S = "77777777777"
P0, P1, P2, P3 = "79000000000", "79000000001", "79000000002", "79000000003"
T0 = 1700000000

# Made-up call records: (offset in seconds, caller, callee).
CASES = [
    (0, A, B),  # 1: first call of the pair
    (60, B, A),  # 2: call back, flagged
    (60, B, A),  # 3: exact duplicate of 2
    (120, B, A),  # 4: same direction, flagged
    (1920, A, B),  # 5: gap of exactly N, not flagged
    (3719.5, B, A),  # 6: gap of 1799.5 s, flagged
    (10, A, C),  # 7: one-way pair
    (20, A, C),  # 8: one-way pair
    (30, D, D),  # 9: self-call
    (40, D, D),  # 10: self-call
    (100, C, D),  # 11: first call of the pair
    (200, C, D),  # 12: flagged only because of 13
    (90000, D, C),  # 13: reverse call a day later
    (500, A, S),  # 14: first call of the pair
    (510, S, A),  # 15: the stand-in forms a pair
    (5000, P0, P3),  # 16
    (50000, P3, P0),  # 17
    (5010, P1, P2),  # 18: flagged only with the sum-of-squares key
    (70000, P2, P1),  # 19
]


@pytest.fixture(scope="module")
def calls(spark):
    return spark.createDataFrame(
        [(float(T0 + off), a, b, 2, 2, 17) for off, a, b in CASES], schemas.CALLS
    )


def _keys(df):
    return sorted((r.calling_number, r.called_number, r.ce_ts.timestamp()) for r in df.collect())


def test_reports(calls):
    annotated = cd.changedir_annotated(calls)
    assert annotated.count() == 14
    assert cd.changedir_count(calls).collect()[0].flagged == 5
    flagged = _keys(cd.changedir_flagged(calls))
    want = sorted((CASES[i - 1][1], CASES[i - 1][2], float(T0 + CASES[i - 1][0])) for i in (2, 4, 6, 12, 15))
    assert flagged == want
    assert cd.all_except_changedir(calls).count() == 13
    assert cd.changedir_flagged_compat(calls).count() == 6


@pytest.mark.parametrize("n,count", [(-5, 0), (0, 0), (60, 1), (61, 3), (1801, 6)])
def test_threshold(calls, n, count):
    assert cd.changedir_count(calls, n).collect()[0].flagged == count


def test_threshold_must_be_whole(calls):
    for bad in (1.5, "1.5", "abc", None, True):
        with pytest.raises(ValueError):
            cd.changedir_count(calls, bad)
    assert cd.changedir_count(calls, "1800").collect()[0].flagged == 5


def test_export_lines(calls):
    lines = {r.line for r in report_lines(cd.changedir_flagged(calls)).collect()}
    assert "2023-11-14 22:14:20+00:00,79260000002,79160000001,2,2,17" in lines
    assert "2023-11-14 23:15:19.500000+00:00,79260000002,79160000001,2,2,17" in lines


def test_tie_at_one_instant(spark):
    df = spark.createDataFrame([(T0 + 0.0, A, B, 2, 2, 17), (T0 + 0.0, B, A, 2, 2, 17)], schemas.CALLS)
    got = {(r.calling_number, r.deny_period) for r in cd.changedir_annotated(df).collect()}
    assert got == {(A, None), (B, True)}


def test_null_times_and_codes(spark):
    # Made-up rows: NULL times sort last in their pair and are never flagged.
    df = spark.createDataFrame(
        [(T0 + 0.0, A, B, 2, 2, 17), (None, B, A, 2, 2, 17), (None, B, A, None, 2, 17), (T0 + 5.0, B, A, 2, 2, None)],
        schemas.CALLS,
    )
    got = {
        ((r.ce_ts is None), r.event_type_bscm, r.ext_basic_service_code, r.prev_ts is None, r.deny_period)
        for r in cd.gap_flags(df).collect()
    }
    assert got == {
        (False, 2, 17, True, None),
        (False, 2, None, False, True),
        (True, 2, 17, False, None),
        (True, None, 17, True, None),
    }
    assert cd.changedir_count(df).collect()[0].flagged == 1


def test_split_width_does_not_change_result(calls):
    base = _keys(cd.changedir_flagged(calls))
    for width in (1, 7, 3600, 10**7):
        assert _keys(cd.changedir_flagged(calls, split_seconds=width)) == base


def brute_force_flagged(rows, n):
    """Straight from the rule: distinct rows, reciprocal pairs, time order per pair."""
    distinct = set(rows)
    pairs = {(a, b) for _, a, b, *_ in distinct if a is not None and b is not None}
    by_pair = defaultdict(list)
    for r in distinct:
        _, a, b, *_ = r
        if a is None or b is None or a == b or (b, a) not in pairs:
            continue
        by_pair[(min(a, b), max(a, b))].append(r)

    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r)

    flagged = set()
    for rs in by_pair.values():
        rs.sort(key=key)
        for prev, cur in zip(rs, rs[1:]):
            if prev[0] is not None and cur[0] is not None and cur[0] - prev[0] < n * 1_000_000:
                flagged.add(cur)
    return flagged


row = st.tuples(
    st.one_of(st.none(), st.integers(0, 40).map(lambda s: s * 250_000)),
    st.sampled_from([A, B, C, None]),
    st.sampled_from([A, B, C]),
    st.sampled_from([2, 3, None]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25), st.sampled_from([0, 1, 2, 5]))
def test_matches_brute_force(spark, rows_in, n):
    data = [((None if us is None else T0 + us / 1e6), a, b, code, 2, 17) for us, a, b, code in rows_in]
    df = spark.createDataFrame(data, schemas.CALLS)
    model_rows = [((None if us is None else T0 * 1_000_000 + us), a, b, code, 2, 17) for us, a, b, code in rows_in]
    want = brute_force_flagged(model_rows, n)
    got_df = cd.changedir_flagged(df, n, split_seconds=3).select(
        F.unix_micros("ce_ts").alias("us"), "calling_number", "called_number", "event_type_bscm", "service_key",
        "ext_basic_service_code",
    )
    got = {tuple(r) for r in got_df.collect()}
    assert got == want
    # Flagged and the rest split the distinct calls.
    rest = cd.all_except_changedir(df, n)
    assert rest.count() + len(got) == distinct_calls(df).count()


def test_invariant_to_repeats_and_order(calls):
    base = cd.changedir_count(calls).collect()[0].flagged
    doubled = calls.unionByName(calls).repartition(3)
    assert cd.changedir_count(doubled).collect()[0].flagged == base


def test_raising_threshold_never_removes_flags(calls):
    small = set(_keys(cd.changedir_flagged(calls, 100)))
    large = set(_keys(cd.changedir_flagged(calls, 4000)))
    assert small <= large
    sweep = {r.n_seconds: r.flagged for r in cd.changedir_count_sweep(calls, [60, 61, 1800, 1801]).collect()}
    assert sweep == {60: 1, 61: 3, 1800: 5, 1801: 6}


def test_compat_fails_on_non_integer_numbers(spark):
    df = spark.createDataFrame([(T0 + 0.0, "7900000A001", B, 2, 2, 17), (T0 + 1.0, B, "7900000A001", 2, 2, 17)], schemas.CALLS)
    with pytest.raises(Exception):
        cd.changedir_flagged_compat(df).collect()


def test_adding_calls_never_removes_a_flag(spark, calls):
    before = set(_keys(cd.changedir_flagged(calls)))
    # Made-up extra calls at new instants, one of them between two calls of the pair A-B.
    extra = spark.createDataFrame(
        [(float(T0 + 1000), A, B, 2, 2, 17), (float(T0 + 95000), C, D, 2, 2, 17), (float(T0 + 7), D, A, 2, 2, 17)],
        schemas.CALLS,
    )
    after = set(_keys(cd.changedir_flagged(calls.unionByName(extra))))
    assert before <= after


def test_hot_pair_is_spread_over_tasks(spark):
    # A made-up hot pair: 6000 calls alternating direction, one every 7 seconds (about 700 minutes).
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = [(T0 + 7.0 * i, A if i % 2 else B, B if i % 2 else A, 2, 2, 17) for i in range(6000)]
        df = spark.createDataFrame(rows, schemas.CALLS)
        a = cd.annotated_calls(df, 1800)
        sizes = [r["count"] for r in a.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 6000
        assert max(sizes) < 6000 / 2
        assert cd.changedir_count(df).first()["flagged"] == 5999
    finally:
        spark.conf.set(key, before)


def test_pair_reports_on_hand_worked_calls(calls):
    pairs = {(r.lo, r.hi): (r.lo_to_hi, r.hi_to_lo) for r in cd.reciprocal_pairs(calls).collect()}
    assert pairs == {(A, B): (2, 4), (C, D): (2, 1), (S, A): (1, 1), (P0, P3): (1, 1), (P1, P2): (1, 1)}
    collisions = [(r.n_pairs, r.pairs) for r in cd.group_num_collisions(calls).collect()]
    assert collisions == [(2, [f"{P0}-{P3}", f"{P1}-{P2}"])]
    summary = {(r.lo, r.hi): (r.rows, r.distinct, r.directions, r.self, r.reciprocal) for r in cd.pair_call_summary(calls).collect()}
    assert summary[(A, B)] == (6, 5, 2, False, True)
    assert summary[(C, A)] == (2, 2, 1, False, False)
    assert summary[(D, D)] == (2, 2, 1, True, False)
    per_pair = {(r.lo, r.hi): (r.calls, r.flagged) for r in cd.flagged_per_pair(calls).collect()}
    assert per_pair[(A, B)] == (5, 3) and per_pair[(C, D)] == (3, 1) and per_pair[(P1, P2)] == (2, 0)


def test_newly_flagged_calls_are_the_difference_of_two_reports(spark):
    rng = random.Random(3)  # made-up calls among few numbers, many at the same instant
    def made(n):
        return [(rng.choice([None, *(float(t) for t in range(0, 4000, 25))]), *rng.choices([None, "1", "2", "3", "4"], [1, 9, 9, 9, 9], k=2), 2, rng.choice([2, None]), 1) for _ in range(n)]

    old, new = made(60), made(25)
    before, added = (spark.createDataFrame(r, schemas.CALLS) for r in (old, new + old[:9]))
    flagged = lambda df: {tuple(r) for r in cd.changedir_flagged(df, 60).collect()}
    got = [tuple(r) for r in cd.newly_flagged(before, added, 60, split_seconds=100).collect()]
    assert {r[:-1] for r in got} == flagged(before.union(added)) - flagged(before) and len(got) > 5
    stored = {tuple(r) for r in distinct_call_set(before).select(F.timestamp_micros("us"), *OTHER_COLUMNS).collect()}
    assert all(r[-1] == (r[:-1] in stored) for r in got) and len({r[-1] for r in got}) == 2
    assert cd.newly_flagged(before, before.limit(20), 60).count() == 0
