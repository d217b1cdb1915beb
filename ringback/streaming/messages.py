"""Continuous extraction of call-setup dump lines from arriving messages.

A capture's messages may arrive over several micro-batches, so line numbers
(positions in frame order over the whole capture) are only final once the
capture is complete.  Each batch appends its call-setup lines, keyed by
capture and frame, to a state table and records each capture's latest frame
time.  A capture counts as complete once the stream has seen messages more
than ``grace_seconds`` newer than the capture's last frame (an event-time
watermark per capture); captures still open when the stream ends are completed
by :meth:`SetupDumpState.finalise`.  Completed captures are numbered over all
their lines and written as one dump file each.  Should a message of a written
capture still arrive, the capture is written again.

Every attempt writes into a folder of its own and is recorded in the ``done``
table only when its files are in place, so a crash in between leaves files that
no record names, and the replayed batch writes them anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringback.operators import messages
from ringback.operators.ordered import with_running_count
from ringback.plans.files import write_named_text_files
from ringback.sources import schemas
from ringback.sources.dumps import scan_numbered_lines

_LINES = "capture_file string, frame_number long, value string, batch_id long"
_SEEN = "capture_file string, last_time double, batch_id long"
# Steps order the records: batch b has step 2b, and an end of the stream after it 2b + 1.
_DONE = "capture_file string, folder string, step long"

DEFAULT_GRACE_SECONDS = 3600


class SetupDumpState:
    def __init__(self, root: str, grace_seconds: float = DEFAULT_GRACE_SECONDS):
        self.root = root.rstrip("/")
        self.grace_seconds = float(grace_seconds)
        self.lines = f"{self.root}/lines"
        self.seen = f"{self.root}/seen"
        self.done = f"{self.root}/done"
        self.dumps = f"{self.root}/dumps"

    def _exists(self, spark: SparkSession, path: str) -> bool:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        if not self._exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    def numbered_lines(self, spark: SparkSession, captures: DataFrame | None = None) -> DataFrame:
        """Extracted lines so far, of ``captures`` or of all, with line numbers over each whole capture."""
        lines = self._read(spark, self.lines, _LINES).drop("batch_id")
        if captures is not None:
            lines = lines.join(captures, "capture_file", "left_semi")
        part = F.col("frame_number") - F.pmod(F.col("frame_number"), F.lit(messages.FRAME_BLOCK))
        n = with_running_count(
            lines.dropDuplicates(["capture_file", "frame_number"]),
            ["capture_file"],
            [F.col("frame_number").asc_nulls_last()],
            part,
            F.lit(True),
            "line_number",
        )
        return n.select(F.concat("capture_file", F.lit(".txt")).alias("source_file"), "line_number", "value")

    def written_dumps(self, spark: SparkSession) -> DataFrame:
        """Where the latest dump of each capture is: ``capture_file``, ``folder``.  One without call setups has none."""
        latest = self._read(spark, self.done, _DONE).groupBy("capture_file").agg(F.max_by("folder", "step").alias("folder"))
        return latest.where(F.col("folder").isNotNull())

    def read_dumps(self, spark: SparkSession) -> DataFrame:
        """The lines of every capture's latest dump file: ``source_file``, ``line_number``, ``value``."""
        latest = self.written_dumps(spark).select(
            F.concat("capture_file", F.lit(".txt")).alias("source_file"), F.substring_index("folder", "/", -1).alias("attempt")
        )
        if latest.isEmpty():
            return spark.createDataFrame([], "source_file string, line_number long, value string")
        lines = scan_numbered_lines(spark, f"{self.dumps}/*")
        lines = lines.withColumn("attempt", F.element_at(F.split("path", "/"), -2))
        return lines.join(latest, ["source_file", "attempt"], "left_semi").select("source_file", "line_number", "value")

    def _write(self, spark: SparkSession, captures: DataFrame, step: int) -> None:
        """Write dump files of ``captures`` into a new folder, then record them as done."""
        if captures.isEmpty():
            return
        out = f"{self.dumps}/{uuid.uuid4().hex}"
        write_named_text_files(self.numbered_lines(spark, captures), out, "source_file", ["line_number"], "value")
        with_lines = self._read(spark, self.lines, _LINES).select("capture_file").distinct().withColumn("folder", F.lit(out))
        (
            captures.join(with_lines, "capture_file", "left")
            .select("capture_file", "folder", F.lit(step).cast("long").alias("step"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("step")
            .parquet(self.done)
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def overwrite(df: DataFrame, path: str) -> None:
            (
                df.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )

        setups = messages.filter_call_setup(batch)
        overwrite(setups.select("capture_file", "frame_number", messages.dump_value(setups).alias("value")), self.lines)
        overwrite(batch.groupBy("capture_file").agg(F.max("frame_time_epoch").alias("last_time")), self.seen)

        seen = self._read(spark, self.seen, _SEEN).where(F.col("batch_id") <= batch_id)
        last = seen.groupBy("capture_file").agg(F.max("last_time").alias("last_time"))
        horizon = seen.agg((F.max("last_time") - F.lit(self.grace_seconds)).alias("horizon"))
        done = self._read(spark, self.done, _DONE).where(F.col("step") < 2 * batch_id).select("capture_file").distinct()
        closed = last.crossJoin(F.broadcast(horizon)).where(F.col("last_time") < F.col("horizon")).select("capture_file")
        newly_closed = closed.join(done, "capture_file", "left_anti")
        touched_done = seen.where(F.col("batch_id") == batch_id).select("capture_file").join(done, "capture_file", "left_semi")
        self._write(spark, newly_closed.unionByName(touched_done).distinct(), 2 * batch_id)

    def finalise(self, spark: SparkSession) -> None:
        """Complete every capture still open (call when the stream has ended; it may go on afterwards)."""
        seen = self._read(spark, self.seen, _SEEN)
        last_batch = seen.agg(F.max("batch_id")).first()[0]
        open_captures = seen.select("capture_file").distinct().join(
            self._read(spark, self.done, _DONE).select("capture_file"), "capture_file", "left_anti"
        )
        self._write(spark, open_captures, 2 * (last_batch or 0) + 1)


def message_stream(spark: SparkSession, folder: str, max_files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.SIGNAL_MESSAGES)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_batch))
    return reader.parquet(folder)


def start_setup_extraction(
    spark: SparkSession, stream: DataFrame, state: SetupDumpState, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(state.process_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

