import math

from pyspark.sql import functions as F

from ringback.llm import mixing as M


def test_copies_follow_the_inverted_distribution(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"), F.when(F.col("id") % 4 == 0, "a").when(F.col("id") % 4 == 1, None).otherwise("b").alias("source"), F.lit("x").alias("copy"))
    weights = spark.createDataFrame([("a", 2.0), ("b", 1.0), (None, 1.0), ("gone", 4.0)], "source string, weight double")
    rates = {r.source: r.rate for r in M.repetition_rates(docs, weights).collect()}
    assert rates == {"a": 2.0, "b": 0.5, None: 1.0}
    got = M.mix_sources(docs, weights, seed=3).select("doc_id", "source", "copy").collect()
    counts = {}
    for r in got:
        counts.setdefault(r.doc_id, []).append(r.copy)
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in counts.values())
    hashes = {r[0]: r[1] for r in docs.select("doc_id", F.xxhash64(F.lit(3), "doc_id")).collect()}
    for i in range(4000):
        u, rate, k = ((hashes[i] % 2**64 >> 11) + 0.5) / 2**53, (2.0, 1.0, 0.5, 0.5)[i % 4], 0
        total = math.exp(-rate)
        while total <= u:
            k += 1
            total += math.exp(-rate) * rate**k / math.factorial(k)
        assert len(counts.get(i, [])) == k
    order = [r.doc_id for r in got]
    assert order != sorted(order)


def test_large_rates_do_not_underflow(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (2, "b" * 5000, "t")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s", 1.0), ("t", 1.0)], "source string, weight double")
    n = M.mix_sources(docs, weights).where("source = 's'").count()
    assert 2200 < n < 2800


def test_odd_rows(spark):
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    docs = spark.createDataFrame([(1, None, "s"), (2, "", "s"), (3, "abc", None)], "doc_id long, text string, source string")
    assert M.mix_sources(docs, weights).count() == 0
    assert M.mix_sources(docs.limit(0), weights).columns == ["doc_id", "text", "source", "copy"]
    assert {r.source for r in M.smoothed_weights(docs).collect()} == {"s", None}


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.format_string("%04d", "id").alias("text"), F.when(F.col("id") < 1000, "a").otherwise("b").alias("source"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    counts = {r.source: r["count"] for r in M.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert 400 < counts["a"] < 600 and 1350 < counts["b"] < 1650


def test_rates_of_a_million(spark):
    rates = spark.createDataFrame([("a", 1e6), ("b", 30.0), (None, 0.0)], "source string, rate double")
    steps = {r["_source"]: (r["_first"], r["_steps"]) for r in M._poisson_steps(rates).collect()}
    first, sums = steps["a"]
    assert first == 1_000_000 - 12_020 and len(sums) == 2 * 12_020 + 1 and abs(sums[-1] - 1) < 1e-6
    assert abs(sums[12_020] - 0.5) < 1e-3  # the median of a large mean is the mean
    exact = 0
    for k, got in enumerate(steps["b"][1]):
        exact += math.exp(-30) * 30**k / math.factorial(k)
        assert abs(got - exact) < 1e-12
    assert set(steps[None][1]) == {1.0}
