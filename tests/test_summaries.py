"""Approximate summaries against exact answers, rings against union-find, the learned threshold."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ringback.operators import approx, changedir, cleaning, rings
from ringback.sources import schemas, tables
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def calls_sf(spark, data_dir):
    return tables.call_records(spark, os.path.join(data_dir, "sf0.01"))


def test_distinct_numbers_per_day_within_five_percent(spark, data_dir, calls_sf):
    got = {r.day.isoformat(): r.numbers for r in approx.distinct_numbers_per_day(calls_sf).collect()}
    sql = """
    SELECT CAST(make_timestamp(us) AS DATE) AS day, CAST(count(DISTINCT n) AS BIGINT) AS numbers FROM (
      SELECT CAST(floor(idp_recieved) AS BIGINT) * 1000000
             + CAST(round_even((idp_recieved - floor(idp_recieved)) * 1000000.0, 0) AS BIGINT) AS us,
             unnest([calling_number, called_number]) AS n
      FROM call_records WHERE idp_recieved IS NOT NULL)
    GROUP BY 1"""
    exact = duckdb_rows(sql, os.path.join(data_dir, "sf0.01"), ["day", "numbers"])
    exact = {d: n for (d, n) in exact}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_gap_quantiles_rank_error(calls_sf):
    gaps = sorted(r.gap_seconds for r in approx.reciprocal_gaps(calls_sf).collect())
    count = len(gaps)
    for r in approx.gap_quantiles(calls_sf).collect():
        lo = sum(1 for g in gaps if g < r.gap_seconds)
        hi = sum(1 for g in gaps if g <= r.gap_seconds)
        target = r.p * count
        assert lo - 0.01 * count <= target <= hi + 0.01 * count


def test_heavy_callers(spark):
    # Made-up rows: one number places half of all calls.
    rows = [(1700000000.0 + i, "78005550100" if i % 2 else f"790000{i:05d}", "79000000001", 2, 2, 17) for i in range(400)]
    df = spark.createDataFrame(rows, schemas.CALLS)
    got = {r.calling_number: r.calls for r in approx.top_callers(df, 0.01).collect()}
    assert got == {"78005550100": 200}
    # A small share makes the sketch track more items than there are callers here, so it is exact.
    exact = {r.calling_number: r.calls for r in approx.top_callers(df, 0.0001).collect()}
    assert exact["78005550100"] == 200 and len(exact) == 201


def test_heavy_callers_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    calls = tables.call_records(spark, base)
    # sf0.1 has more distinct callers than the sketch tracks, so the counts are genuine estimates.
    got = {r.calling_number: r.calls for r in approx.top_callers(calls, 0.01).collect()}
    exact = {
        r.calling_number: r.n
        for r in calls.where(F.col("calling_number").isNotNull()).groupBy("calling_number").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    total = sum(exact.values())
    for number, n in exact.items():
        if n > 0.01 * total:
            assert number in got
    for number, est in got.items():
        assert exact[number] >= 0.005 * total
        assert abs(est - exact[number]) <= 0.001 * total


def union_find_rings(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    return {x: (min(m), len(m)) for m in members.values() for x in m}


def test_rings_match_union_find(calls_sf):
    pairs = [(r.lo, r.hi) for r in changedir.reciprocal_pairs(calls_sf).collect()]
    want = union_find_rings(pairs)
    got = {r.number: (r.ring, r.ring_size) for r in rings.reciprocal_call_rings(calls_sf).collect()}
    assert got == want


def test_rings_long_chain(spark):
    # Made-up chain of numbers calling each other in both directions.
    nums = [f"7900000{i:04d}" for i in range(40)]
    rows = []
    for a, b in zip(nums, nums[1:]):
        rows += [(1700000000.0, a, b, 2, 2, 17), (1700000001.0, b, a, 2, 2, 17)]
    df = spark.createDataFrame(rows, schemas.CALLS)
    got = {r.number: (r.ring, r.ring_size) for r in rings.reciprocal_call_rings(df).collect()}
    assert got == {n: (nums[0], 40) for n in nums}


def test_learned_threshold_separates_modes(spark):
    # Made-up pairs: callbacks 20-40 s apart and repeats 6-10 hours apart.
    rows = []
    for p in range(30):
        a, b = f"790000{p:05d}", f"791000{p:05d}"
        t = 1700000000.0 + p * 100000
        for k in range(6):
            rows.append((t, a, b, 2, 2, 17))
            rows.append((t + 20 + k * 3, b, a, 2, 2, 17))
            t += 6 * 3600 + k * 600
    df = spark.createDataFrame(rows, schemas.CALLS)
    r = approx.learn_callback_threshold(df).collect()[0]
    assert 40 < r.n_seconds < 6 * 3600
    assert r.quick == 30 * 6
    flagged = changedir.changedir_count(df, r.n_seconds).collect()[0].flagged
    assert flagged == r.quick


def test_count_sweep_is_monotone(calls_sf):
    got = sorted((r.n_seconds, r.flagged) for r in changedir.changedir_count_sweep(calls_sf).collect())
    counts = [c for _, c in got]
    assert counts == sorted(counts)
    assert dict(got)[1800] == changedir.changedir_count(calls_sf).collect()[0].flagged


def test_flag_chains_cover_flagged_calls(calls_sf):
    chains = changedir.flag_chains(calls_sf)
    totals = chains.agg(F.sum("calls").alias("calls"), F.count(F.lit(1)).alias("chains")).collect()[0]
    flagged = changedir.changedir_count(calls_sf).collect()[0].flagged
    assert totals.calls - totals.chains == flagged


def test_counter_laws_on_the_dump_lines(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        lines = tables.dump_lines(spark, os.path.join(data_dir, scale))
        total = lines.count()
        for r in cleaning.ingest_counters(lines).collect():
            assert r.normalized_numbers + r.no_need_normalization + r.bad_numbers == 2 * r.good_record
            assert r.bad_release_code == 0
        t = cleaning.ingest_counters_total(lines).collect()[0]
        assert t.good_record + t.bad_record_too_short + t.bad_record_too_long + t.surplus_fields == total


def test_learned_threshold_without_a_choice_keeps_the_gap_count(spark):
    schema = "idp_recieved double, calling_number string, called_number string, event_type_bscm short, service_key short, ext_basic_service_code short"
    call = lambda t, a, b: (float(t), a, b, 2, 1, 17)
    for calls, gaps in (([], 0), ([call(0, "a", "b"), call(60, "b", "a")], 1), ([call(5, "a", "b"), call(5, "b", "a")], 1)):
        r = approx.learn_callback_threshold(spark.createDataFrame(calls, schema)).first()
        assert (r.n_seconds, r.gaps, r.quick, r.quick_share) == (None, gaps, None, None)
