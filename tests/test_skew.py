"""A key that holds most rows is spread over several tasks."""

from contextlib import contextmanager

from pyspark.sql import functions as F

from ringback.operators import calls, cleaning
from ringback.sources import dumps, schemas

# Limits so low that a few thousand rows count as a skewed partition.
SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "0",
}


@contextmanager
def small_limits(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL_LIMITS}
    for k, v in SMALL_LIMITS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_calls_of_a_hot_pair(spark):
    # Made-up calls: one pair calls all the time, others once or one way only.
    rows = [(1.7e9 + i, *(("79160000001", "79260000002") if i % 9 else ("79260000002", "79160000001")), 2, 2, 17) for i in range(20_000)]
    rows += [(1.7e9 + i, f"7903{i:07}", "79850000004", 2, 2, 17) for i in range(500)]
    table = spark.createDataFrame(rows, schemas.CALLS).repartition(12)
    with small_limits(spark):
        found = calls.reciprocal_calls(table)
        assert found.count() == 20_000
        assert tasks(found) > 3


def test_late_lines_of_a_hot_file(spark):
    # Made-up lines: a third of a large file is two hours late.
    line = lambda i: f"{1_700_000_000 + i - (7200 if i % 3 == 0 else 0)}.000000000,79160000001,79260000002,2,2,17"
    rows = [(line(i % 600), "big.txt") for i in range(12_000)] + [(line(1), f"{i}.txt") for i in range(40)]
    table = spark.createDataFrame(rows, "value string, source_file string").repartition(12)
    with small_limits(spark):
        late = cleaning.late_dump_lines(table)
        assert late.count() == 4000
        assert tasks(late) > 3


def test_lines_of_a_large_file_are_numbered_in_order(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(9000)]
    (tmp_path / "big 1%+.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "small.txt").write_text("only\r\n")
    with small_limits(spark):
        plain = dumps.scan_text_lines(spark, str(tmp_path))
        assert tasks(plain) > 3
        assert {r.source_file for r in plain.select("source_file").distinct().collect()} == {"big 1%+.txt", "small.txt"}
        got = dumps.scan_numbered_lines(spark, str(tmp_path)).orderBy("source_file", "line_number").collect()
    assert [(r.source_file, r.line_number, r.value) for r in got] == [("big 1%+.txt", i, v) for i, v in enumerate(lines, 1)] + [("small.txt", 1, "only\r")]
