"""Continuously maintained reports while call records arrive as a stream.

Flagged calls.  A new call can make an old pair reciprocal, or change which
call precedes another, so no result is final and no watermark may drop rows.
Two facts bound the work of a micro-batch:

* a call only affects its own number pair (reciprocity and time order are
  per pair), and reciprocity never goes away once a pair has it;
* whether a call is flagged depends only on the pair's calls in the N seconds
  before it.  Cut time into buckets N seconds wide: a new call in bucket ``b``
  can only change flags in buckets ``b`` and ``b + 1``, and recomputing bucket
  ``a`` needs only the calls of buckets ``a - 1`` and ``a``.

Each batch appends its rows and per-pair directions (under its batch id, with
dynamic partition overwrite, so a replayed batch replaces itself), then
recomputes the flagged calls of the buckets it affects: ``b`` and ``b + 1`` of
each new call in a pair that was already reciprocal, and every bucket of a pair
that became reciprocal in this batch.  The current result is, per
``(pair, bucket)``, the rows written by the latest batch that touched it; a batch
says what it touched only after its flagged calls are written, so readers see the
result of the batch before until then, also when it breaks off.  A
hot pair costs each batch only the buckets its new calls fall in.

Hourly volume.  Rows per hour use Spark's streaming aggregation; distinct
callers per hour use streaming de-duplication of ``(hour, caller)`` followed by
a count.  Neither has a watermark, so rows days late still count; the state
holds one row per hour and one per distinct caller and hour.  It grows with the
calls, so it is kept in RocksDB, on disk, and not in the memory of the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ringback.functions.pairs import pair_hi, pair_lo
from ringback.functions.timeconv import MICROS_PER_SECOND, epoch_micros, utc_hour
from ringback.operators import changedir
from ringback.operators.calls import distinct_call_set, is_pair_call, with_ce_ts
from ringback.operators.ordered import with_previous
from ringback.session import ensure_checkpoint_dir
from ringback.sources import schemas
from ringback.sources.schemas import CALL_COLUMNS, REPORT_COLUMNS


class FlaggedCallState:
    """Folders of the incrementally maintained flagged-call result under ``root``."""

    def __init__(self, root: str, n_seconds=changedir.DEFAULT_THRESHOLD):
        self.root = root.rstrip("/")
        self.n_seconds = changedir.threshold_seconds(n_seconds)
        self.calls = f"{self.root}/calls"
        self.pairs = f"{self.root}/pairs"
        self.flagged = f"{self.root}/flagged"
        self.planned = f"{self.root}/planned"
        self.touched = f"{self.root}/touched"

    _FLAGGED = T.StructType(
        [T.StructField("ce_ts", T.TimestampType())]
        + [f for f in schemas.CALLS.fields if f.name != "idp_recieved"]
        + [
            T.StructField("lo", T.StringType()),
            T.StructField("hi", T.StringType()),
            T.StructField("bucket", T.LongType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    _TOUCHED = "lo string, hi string, bucket long, batch_id long"
    _PAIRS = "lo string, hi string, fwd boolean, rev boolean, batch_id long"

    def _exists(self, spark: SparkSession, path: str) -> bool:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _read(self, spark: SparkSession, path: str, schema) -> DataFrame:
        if not self._exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    def accumulated_calls(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(schemas.CALLS.fields + [T.StructField("batch_id", T.LongType())])
        return self._read(spark, self.calls, schema)

    def current_flagged(self, spark: SparkSession) -> DataFrame:
        """The flagged calls as of the last completed batch."""
        touched = self._read(spark, self.touched, self._TOUCHED)
        latest = touched.groupBy("lo", "hi", "bucket").agg(F.max("batch_id").alias("batch_id"))
        flagged = self._read(spark, self.flagged, self._FLAGGED)
        return flagged.join(latest, on=["lo", "hi", "bucket", "batch_id"], how="left_semi").select(*REPORT_COLUMNS)

    def _bucket(self) -> F.Column:
        width = F.lit(self.n_seconds * MICROS_PER_SECOND)
        return ((F.col("us") - F.pmod(F.col("us"), width)) / width).cast("long")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)

        def overwrite(df: DataFrame, path: str) -> None:
            (
                df.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )

        overwrite(batch.select(*CALL_COLUMNS), self.calls)
        with_pair = batch.where(is_pair_call()).withColumn("lo", pair_lo()).withColumn("hi", pair_hi())
        overwrite(
            with_pair.groupBy("lo", "hi").agg(
                F.max(F.col("calling_number") == F.col("lo")).alias("fwd"),
                F.max(F.col("calling_number") == F.col("hi")).alias("rev"),
            ),
            self.pairs,
        )
        if self.n_seconds <= 0:
            overwrite(spark.createDataFrame([], self._TOUCHED).drop("batch_id"), self.touched)
            return

        pairs = self._read(spark, self.pairs, self._PAIRS).where(F.col("batch_id") <= batch_id)

        # Reciprocal pairs, found once: ``known`` tells whether they were so before this batch.
        before = F.col("batch_id") < batch_id
        reciprocal = (
            pairs.groupBy("lo", "hi")
            .agg(
                F.max("fwd").alias("f"),
                F.max("rev").alias("r"),
                F.max(F.col("fwd") & before).alias("f_before"),
                F.max(F.col("rev") & before).alias("r_before"),
            )
            .where("f and r")
            .select("lo", "hi", F.expr("f_before and r_before").alias("known"))
            .checkpoint()
        )
        newly = reciprocal.where("not known")

        # Repeats stay in until the calls that matter are picked, so the whole history is never shuffled for them.
        history = (
            self.accumulated_calls(spark)
            .where((F.col("batch_id") <= batch_id) & is_pair_call())
            .withColumn("us", epoch_micros("idp_recieved"))
            .where(F.col("us").isNotNull())
            .withColumn("lo", pair_lo())
            .withColumn("hi", pair_hi())
            .withColumn("bucket", self._bucket())
        )
        new_buckets = (
            with_pair.select("lo", "hi", epoch_micros("idp_recieved").alias("us"))
            .where(F.col("us").isNotNull())
            .select("lo", "hi", self._bucket().alias("bucket"))
            .join(reciprocal.where("known"), ["lo", "hi"], "left_semi")
            .distinct()
        )
        affected = (
            new_buckets.select("lo", "hi", F.explode(F.array("bucket", F.col("bucket") + 1)).alias("bucket"))
            .unionByName(history.join(newly, ["lo", "hi"], "left_semi").select("lo", "hi", "bucket"))
            .distinct()
        )
        overwrite(affected, self.planned)
        stored = self._read(spark, self.planned, self._TOUCHED).where(F.col("batch_id") == batch_id).drop("batch_id")
        needed = stored.unionByName(stored.withColumn("bucket", F.col("bucket") - 1)).distinct()
        context = distinct_call_set(history.join(needed, ["lo", "hi", "bucket"], "left_semi"))
        context = context.withColumn("lo", pair_lo()).withColumn("hi", pair_hi())
        timed = with_previous(
            context,
            ["lo", "hi"],
            changedir.call_order(),
            changedir.time_part(changedir.DEFAULT_SPLIT_SECONDS),
            "us",
            "prev_us",
        )
        flagged = (
            timed.where(changedir.gap_flag(F.col("us"), F.col("prev_us"), self.n_seconds))
            .withColumn("bucket", self._bucket())
            .join(stored, ["lo", "hi", "bucket"], "left_semi")
        )
        overwrite(with_ce_ts(flagged).select(*REPORT_COLUMNS, "lo", "hi", "bucket"), self.flagged)
        overwrite(stored, self.touched)


def start_flagged_stream(
    spark: SparkSession,
    calls_stream: DataFrame,
    state: FlaggedCallState,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``state`` (which holds the threshold N) current while ``calls_stream`` delivers rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        state.process_batch(batch, batch_id)

    writer = calls_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def flagged_count(state: FlaggedCallState, spark: SparkSession) -> DataFrame:
    """One row, ``flagged``: the size of the current flagged set."""
    return state.current_flagged(spark).agg(F.count(F.lit(1)).cast("long").alias("flagged"))


def call_stream(spark: SparkSession, folder: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Call records arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schemas.CALLS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_batch))
    return reader.parquet(folder)


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; one resumed from a checkpoint stays with what it had."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_hourly_volume(
    spark: SparkSession, calls_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the two hourly aggregations; results go to ``out_dir/rows`` and ``out_dir/callers``."""
    timed = calls_stream.select(utc_hour(epoch_micros("idp_recieved")).alias("hour"), "calling_number").where(
        F.col("hour").isNotNull()
    )
    rows = timed.groupBy("hour").agg(F.count(F.lit(1)).alias("rows"))
    callers = (
        timed.where(F.col("calling_number").isNotNull())
        .dropDuplicates(["hour", "calling_number"])
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("callers"))
    )
    queries = []
    for name, df in (("rows", rows), ("callers", callers)):
        w = (
            df.writeStream.outputMode("complete")
            .foreachBatch(_overwrite_sink(f"{out_dir}/{name}"))
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        with _state_on_disk(calls_stream.sparkSession):
            queries.append(w.start())
    return queries


def read_hourly_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.schema("hour timestamp, rows long").parquet(f"{out_dir}/rows")
    callers = spark.read.schema("hour timestamp, callers long").parquet(f"{out_dir}/callers")
    return rows.join(callers, on="hour", how="left").select(
        "hour", "rows", F.coalesce("callers", F.lit(0)).cast("long").alias("callers")
    )
