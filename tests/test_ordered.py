"""The split ordered windows equal one plain window per group, for any way of splitting."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ringback.operators.ordered import with_next, with_previous, with_running_count

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 30)), st.integers(0, 3)),
    min_size=1,
    max_size=40,
)


def _df(spark, rows):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, k string, t long, v int")


def _order():
    return [F.col("t").asc_nulls_last(), F.col("id").asc()]


def _part(width):
    return F.col("t") - F.pmod(F.col("t"), F.lit(width))


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 2, 5, 100]))
def test_previous_matches_plain_window(spark, rows, width):
    df = _df(spark, rows)
    got = {r.id: r.prev for r in with_previous(df, ["k"], _order(), _part(width), "t", "prev").collect()}
    w = Window.partitionBy("k").orderBy(*_order())
    want = {r.id: r.prev for r in df.select("id", F.lag("t").over(w).alias("prev")).collect()}
    assert got == want


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 2, 100]))
def test_carried_columns_match_plain_window(spark, rows, width):
    df = _df(spark, rows)
    key = F.struct(F.col("t"), F.col("id"))
    out = with_previous(df, ["k"], _order(), _part(width), "t", "prev", carry=["v", "id"], order_key=key)
    got = {r.id: (r.prev_v, r.prev_id) for r in out.collect()}
    w = Window.partitionBy("k").orderBy(*_order())
    want = {r.id: (r.pv, r.pi) for r in df.select("id", F.lag("v").over(w).alias("pv"), F.lag("id").over(w).alias("pi")).collect()}
    assert got == want


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 3, 100]))
def test_running_count_matches_plain_window(spark, rows, width):
    df = _df(spark, rows)
    flag = F.col("v") > 1
    got = {r.id: r.n for r in with_running_count(df, ["k"], _order(), _part(width), flag, "n").collect()}
    w = Window.partitionBy("k").orderBy(*_order()).rowsBetween(Window.unboundedPreceding, 0)
    want = {
        r.id: r.n for r in df.select("id", F.sum(F.when(flag, 1).otherwise(0)).over(w).cast("long").alias("n")).collect()
    }
    assert got == want


@SETTINGS
@given(rows_strategy, st.sampled_from([1, 4, 100]))
def test_next_matches_plain_window(spark, rows, width):
    df = _df(spark, rows)
    value = F.when(F.col("v") == 3, F.col("id"))
    got = {r.id: r.nxt for r in with_next(df, ["k"], _order(), _part(width), value, "nxt").collect()}
    w = Window.partitionBy("k").orderBy(*_order()).rowsBetween(0, Window.unboundedFollowing)
    want = {r.id: r.nxt for r in df.select("id", F.first(value, ignorenulls=True).over(w).alias("nxt")).collect()}
    assert got == want


def test_hot_group_is_split_across_tasks(spark):
    # One made-up group holding every row; with one-unit parts it is spread over many partitions.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        df = spark.range(0, 2000).select(F.lit("hot").alias("k"), F.col("id").alias("t"), F.col("id"))
        out = with_previous(df, ["k"], [F.col("t").asc()], F.col("t"), "t", "prev")
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert max(sizes) < 2000 / 2
        assert out.where(F.col("prev") != F.col("t") - 1).count() == 0
        assert out.where(F.col("prev").isNull()).count() == 1
    finally:
        spark.conf.set(key, before)
