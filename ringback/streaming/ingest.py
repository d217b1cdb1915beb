"""File-stream ingest of dump files: each new file is loaded once, surviving restarts.

The stream watches a directory of finished dump files (files must be moved in
whole; names starting with ``.`` or ``_`` are ignored, as by every Spark file
source).  Every micro-batch holds whole files and is handed to the batch loader
(:func:`ringback.plans.load.load_dump_files`), so batch and stream share one
set of rules.  The stream's checkpoint records which files were read; the
ledger makes a replayed batch harmless: files already in the ledger are
skipped, and rows written without a ledger entry are never visible.

A rejected file is reported in the rejects table and is not retried; reload it
with :func:`ringback.plans.load.force_reload` after fixing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ringback.operators import cleaning
from ringback.plans import load
from ringback.sources.dumps import file_name
from ringback.sources.schemas import COUNTERS


def dump_line_stream(spark: SparkSession, watch_dir: str, max_files_per_batch: int | None = None, suffix: str = ".txt") -> DataFrame:
    """The lines of finished dumps, named ``*suffix``, arriving in ``watch_dir``: ``(value, source_file)``."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", f"*{suffix}")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_batch))
    return reader.load(watch_dir).select("value", file_name().alias("source_file"))


def start_dump_ingest(
    spark: SparkSession,
    watch_dir: str,
    store: load.CallStore,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_batch: int | None = None,
    repair: bool = False,
) -> StreamingQuery:
    """Start the ingest stream; each batch runs a load of its files into ``store``."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        load.load_dump_files(batch.sparkSession, batch, store, repair=repair)

    writer = dump_line_stream(spark, watch_dir, max_files_per_batch).writeStream.foreachBatch(load_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_counter_stream(
    spark: SparkSession,
    watch_dir: str,
    counters_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Emit each arriving file's ingest counters once into ``counters_dir``.

    A batch holds whole files, so a file's counters are final when emitted.
    Counters are written under the batch id with dynamic partition overwrite,
    so a replayed batch replaces its own output instead of adding to it.
    """

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        (
            cleaning.ingest_counters(batch)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(counters_dir)
        )

    writer = dump_line_stream(spark, watch_dir, max_files_per_batch).writeStream.foreachBatch(count_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_counters(spark: SparkSession, counters_dir: str) -> DataFrame:
    """Counters emitted by :func:`start_counter_stream`, one row per file."""
    schema = T.StructType(COUNTERS.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(counters_dir).drop("batch_id")
