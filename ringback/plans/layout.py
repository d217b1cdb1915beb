"""Rewrite the call table clustered by number pair, or by single number for lookups.

Pair-wise reports read each pair's calls together.  Rows are range-partitioned
and sorted by ``(lo, hi, idp_recieved)``, so each file holds a contiguous
range of pairs and Parquet min/max statistics on ``lo``/``hi`` let a scan of a
few pairs skip most files.  Including the time in the range key splits a hot
pair over several files instead of one; hash bucketing by pair would put a
pair that holds a third of the rows into a single bucket.

Table and column statistics are computed with ``ANALYZE TABLE`` so the
optimizer sizes joins and aggregations from measured row counts.

For questions about single subscribers the calls are stored once for each number
in them, sorted by number, so one filter finds a number's calls in both directions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringback.functions import numbers as nums
from ringback.functions.pairs import pair_hi, pair_lo
from ringback.operators import changedir, history
from ringback.sources.schemas import CALL_COLUMNS


def with_pair(calls: DataFrame) -> DataFrame:
    """Call rows with ``lo``/``hi``: the smaller and larger number in byte order (NULL if one is NULL)."""
    return calls.select(*CALL_COLUMNS, pair_lo().alias("lo"), pair_hi().alias("hi"))


def cluster_by_pair(
    spark: SparkSession, calls: DataFrame, table: str, path: str, files: int | None = None
) -> DataFrame:
    """Write ``calls`` as table ``table`` at ``path``, clustered by pair, and analyse it.

    ``files`` is the number of output files (default: the shuffle partition
    count).  Returns the table.
    """
    n = int(files or spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("lo").asc_nulls_last(), F.col("hi").asc_nulls_last(), F.col("idp_recieved").asc_nulls_last()]
    (
        with_pair(calls)
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .option("path", path)
        .format("parquet")
        .saveAsTable(table)
    )
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.table(table)


def store_by_number(calls: DataFrame, path: str, n_seconds=changedir.DEFAULT_THRESHOLD, files: int | None = None) -> None:
    """Write the distinct calls of each number, and whether they are flagged, to a new folder for :func:`subscriber_history`.

    Files hold ranges of numbers, and those of a number with very many calls hold ranges of its time.
    """
    n = int(files or calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("number"), F.col("ce_ts").asc_nulls_last()]
    rows = history.calls_by_number(calls, n_seconds)
    rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.parquet(path)


def subscriber_history(spark: SparkSession, path: str, numbers: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """All stored calls of the given numbers, and a report on the numbers.

    Numbers are brought to the form that the call table has.  The report has one row for each different text given:
    ``given``, ``number``, ``outcome`` (``malformed``, ``no calls`` or ``found``) and ``calls``.  Malformed numbers are not looked up.
    """
    asked = spark.createDataFrame([(x,) for x in set(numbers)], "given string")
    malformed = F.coalesce(nums.normalize_outcome("given") == nums.BAD, F.lit(True))
    asked = asked.select("given", F.when(~malformed, nums.normalize_number("given")).alias("number"))
    wanted = {r.number for r in asked.collect() if r.number is not None}
    # Literal values reach the file statistics, so only files with these numbers are read.
    calls = spark.read.parquet(path).where(F.col("number").isin(*wanted))
    counts = calls.groupBy("number").agg(F.count(F.lit(1)).alias("calls"))
    outcome = F.when(F.col("number").isNull(), "malformed").when(F.col("calls").isNull(), "no calls").otherwise("found")
    report = asked.join(counts, "number", "left").select("given", "number", outcome.alias("outcome"), F.coalesce("calls", F.lit(0).cast("long")).alias("calls"))
    return calls, report


# Reference SQL (DuckDB dialect): the rows the clustered table holds.
CLUSTERED_ROWS_SQL = """
SELECT *, CASE WHEN calling_number IS NOT NULL AND called_number IS NOT NULL
               THEN least(calling_number, called_number) END AS lo,
          CASE WHEN calling_number IS NOT NULL AND called_number IS NOT NULL
               THEN greatest(calling_number, called_number) END AS hi
FROM call_records
"""
