import numpy as np

from ringback.llm import neighbours as N

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_scores_and_order_against_brute_force(spark):
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    x[100:110] = x[100]
    table = spark.createDataFrame([(i, v.tolist(), "s") for i, v in enumerate(x)], SCHEMA)
    got = {}
    for r in N.nearest(table, table.where("vec_id % 20 == 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    exact, hits = x.astype(float) @ x.astype(float).T, 0
    assert set(got) == set(range(0, 3000, 20))
    for q, found in got.items():
        assert [r["rank"] for r in found] == list(range(1, 11))
        np.testing.assert_allclose([r.score for r in found], exact[q, [r.vec_id for r in found]], rtol=1e-12)
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        best = [i for i in np.argsort(-exact[q], kind="stable") if i != q][:10]
        hits += len({r.vec_id for r in found} & set(best))
    assert hits / (10 * len(got)) >= 0.9


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [0.0, 0.0], "a"), (2, None, "a"), (3, [float("nan"), 1.0], "a"), (4, [None, 1.0], "a"), (5, [1.0], "a"), (6, [float("inf"), 1.0], "a"), (7, [0.5, 0.0], None), (7, [0.5, 0.0], None), (None, [1.0, 1.0], "a")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = N.nearest(table, table, 20).orderBy("query_id").collect()
    assert [tuple(r) for r in got] == [(0, 1, 7, 0.5), (7, 1, 0, 0.5)]
    assert N.nearest(table.limit(0), table, 20).count() == 0


def test_few_clustered_vectors_are_scored():
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(40, 64)), 100, axis=0) + rng.normal(size=(4000, 64)) * 0.15
    queries, radius, k = x[::40], np.linalg.norm(x, axis=1).max(), 20
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    reach = np.sqrt(2 - 2 * np.median(np.sort(unit @ x.T / radius, axis=1)[:, -k - 1]))
    tables = N.Tables(65, 8, reach)
    probes, buckets = tables.of_queries(queries), tables.of_vectors(x, radius)
    at, limits = probes[:, : buckets.shape[1]], probes[:, buckets.shape[1] :]
    met = tables.candidates(at, limits, buckets)
    best = np.argsort(-(queries @ x.T), axis=1)[:, :k]
    assert met.mean() < 0.1 and np.take_along_axis(met, best, axis=1).mean() >= 0.9
    # What a query visits does not depend on the other vectors of a block.
    parts = [tables.candidates(at, limits, buckets[a : a + 500]) for a in range(0, 4000, 500)]
    assert (np.concatenate(parts, axis=1) == met).all()
    assert tables.candidates(at, limits, buckets[:5], 21).all()


def test_lonely_queries_still_get_all_their_neighbours(spark):
    x = np.r_[np.eye(30), -np.eye(30)].astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "s") for i, v in enumerate(x)], SCHEMA)
    counts = N.nearest(table, table.where("vec_id < 5"), 20).groupBy("query_id").count().collect()
    assert len(counts) == 5 and {r["count"] for r in counts} == {20}
