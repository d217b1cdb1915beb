"""Dump directories, dump text files and the load ledger.

A *dump file* is a text file of decoded call-setup fields, one message per
line.  The *ledger* records which dump files were loaded, one row per file per
load: ``(source_file, load_id, loaded_at)``.  A file counts as loaded when its
name is in the ledger; a forced reload adds a row with a later load id, and
readers keep each file's latest load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringback.operators.ordered import with_running_count
from ringback.sources import schemas

DEFAULT_DIRECTORY = "/data/dumps/incoming"
DEFAULT_SUFFIX = ".txt"


class NoInputFiles(RuntimeError):
    """Raised when a run finds no dump file to take."""


def dump_dir_entries(files: DataFrame, directory: str = DEFAULT_DIRECTORY, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Entries a run takes from a directory listing ``(source_file, directory, arrived_at)``.

    Only entries directly in ``directory`` (no subfolders), whose name ends with
    ``suffix`` (case matters) and does not start with ``.`` or ``_`` (hidden or
    unfinished files, which Spark's file sources skip as well).
    """
    name = F.col("source_file")
    return files.where(
        (F.col("directory") == F.lit(directory))
        & name.endswith(suffix)
        & ~name.startswith(".")
        & ~name.startswith("_")
    ).select("source_file", "arrived_at")


def scan_dump_dir(files: DataFrame, directory: str = DEFAULT_DIRECTORY, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Like :func:`dump_dir_entries`, but fails when no entry qualifies."""
    taken = dump_dir_entries(files, directory, suffix)
    if taken.isEmpty():
        raise NoInputFiles(f"no '*{suffix}' dump file in {directory}")
    return taken


def list_dump_dir(spark: SparkSession, directory: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """List a real directory (any Hadoop file system) as ``(source_file, directory, arrived_at)``.

    The listing is metadata only; no file is opened.  Subfolders are not
    entered.  ``arrived_at`` is the file's modification time.
    """
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    path = jvm.org.apache.hadoop.fs.Path(directory)
    fs = path.getFileSystem(jsc.hadoopConfiguration())
    rows = []
    if fs.exists(path):
        for st in fs.listStatus(path):
            if st.isFile():
                rows.append((st.getPath().getName(), directory.rstrip("/"), st.getModificationTime() * 1000))
    df = spark.createDataFrame(rows, "source_file string, directory string, mtime_us long")
    return df.select("source_file", "directory", F.timestamp_micros("mtime_us").alias("arrived_at")).where(
        F.col("source_file").endswith(suffix)
    )


def file_name() -> Column:
    """The name of the file a row was read from, as it is in the folder (Spark gives it percent-encoded)."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def scan_text_lines(spark: SparkSession, folder: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Read every dump file directly in ``folder`` line by line: ``(value, source_file)``.

    Only files whose name ends with ``suffix`` are read, subfolders are not
    entered, and names starting with ``.`` or ``_`` are skipped.  Lines are
    split on LF only, so a trailing CR, surrounding spaces and blank lines are
    kept exactly.  ``source_file`` is the file name without folder.
    """
    df = spark.read.option("lineSep", "\n").text(f"{folder.rstrip('/')}/*{suffix}")
    return df.select("value", file_name().alias("source_file"))


def scan_numbered_lines(spark: SparkSession, folder: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Like :func:`scan_text_lines`, with the 1-based ``line_number`` of each line in its file.

    Lines are counted within the blocks that Spark reads a file in, with offsets
    carried between blocks, so one very large file is read and numbered by many
    tasks.  ``folder`` may be a pattern; ``path`` tells files of one name apart.
    """
    df = spark.read.option("lineSep", "\n").text(f"{folder.rstrip('/')}/*{suffix}").select(
        "value",
        file_name().alias("source_file"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    numbered = with_running_count(df, ["path"], [F.col("block"), F.col("row")], F.col("block"), F.lit(True), "line_number")
    return numbered.select("source_file", "line_number", "value", "path")


# ---------------------------------------------------------------------------
# Ledger
# ---------------------------------------------------------------------------


def ledger_latest_loads(ledger: DataFrame) -> DataFrame:
    """Per file: latest load id (latest ``loaded_at``, ties to the larger id), loads, first and last time."""
    led = ledger.dropDuplicates(["source_file", "load_id", "loaded_at"])
    return led.groupBy("source_file").agg(
        F.max_by("load_id", F.struct("loaded_at", "load_id")).alias("last_load_id"),
        F.count_distinct("load_id").cast("long").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def file_names(spark: SparkSession, names: DataFrame | Iterable[str]) -> DataFrame:
    """Distinct file names as a table ``(source_file)``, from a table or from a short list."""
    if not isinstance(names, DataFrame):
        names = spark.createDataFrame([(n,) for n in names], "source_file string")
    return names.select("source_file").distinct()


def load_plan(lines: DataFrame, ledger: DataFrame, force: DataFrame | Iterable[str] = ()) -> DataFrame:
    """Which files a load takes: one row per file of ``lines`` with ``loaded``, ``last_load_id``, ``action``.

    ``action`` is ``skip`` for a file already in the ledger and not forced,
    otherwise ``load``.
    """
    files = lines.select("source_file").distinct()
    forced_files = file_names(lines.sparkSession, force).withColumn("forced", F.lit(True))
    latest = ledger_latest_loads(ledger).select("source_file", "last_load_id")
    j = files.join(latest, on="source_file", how="left").join(forced_files, on="source_file", how="left")
    loaded = F.col("last_load_id").isNotNull()
    forced = F.coalesce("forced", F.lit(False))
    return j.select(
        "source_file",
        loaded.alias("loaded"),
        "last_load_id",
        F.when(loaded & ~forced, F.lit("skip")).otherwise(F.lit("load")).alias("action"),
    )


def pending_dump_files(files: DataFrame, ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Dump files in the directory not yet in the ledger, with their line counts (0 when empty)."""
    taken = dump_dir_entries(files)
    waiting = taken.join(ledger.select("source_file").distinct(), on="source_file", how="left_anti")
    counts = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    return waiting.join(counts, on="source_file", how="left").select(
        "source_file", "arrived_at", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")
    )


def current_load_rows(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored call rows of each file's current load, repeats kept; files the ledger does not name have none."""
    latest = ledger_latest_loads(ledger).select("source_file", F.col("last_load_id").alias("load_id"))
    return stored.join(latest, ["source_file", "load_id"], "left_semi").select(*stored.columns)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.LEDGER)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the tables.
# ---------------------------------------------------------------------------

DUMP_DIR_ENTRIES_SQL = """
SELECT source_file, arrived_at FROM dump_files
WHERE directory = '/data/dumps/incoming' AND suffix(source_file, '.txt')
  AND NOT starts_with(source_file, '.') AND NOT starts_with(source_file, '_')
"""

LEDGER_LATEST_SQL = """
SELECT source_file, arg_max(load_id, (loaded_at, load_id)) AS last_load_id,
       CAST(count(DISTINCT load_id) AS BIGINT) AS loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM load_ledger GROUP BY source_file
"""

LOAD_PLAN_SQL = f"""
SELECT f.source_file, l.source_file IS NOT NULL AS loaded, l.last_load_id,
       CASE WHEN l.source_file IS NOT NULL THEN 'skip' ELSE 'load' END AS action
FROM (SELECT DISTINCT source_file FROM dump_lines) f
LEFT JOIN ({LEDGER_LATEST_SQL}) l ON f.source_file = l.source_file
"""

PENDING_FILES_SQL = f"""
SELECT e.source_file, e.arrived_at, CAST(count(d.source_file) AS BIGINT) AS lines
FROM ({DUMP_DIR_ENTRIES_SQL}) e LEFT JOIN dump_lines d ON d.source_file = e.source_file
WHERE e.source_file NOT IN (SELECT source_file FROM load_ledger)
GROUP BY e.source_file, e.arrived_at
"""


def orphan_load_rows(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored call rows whose load never reached the ledger for their file, as a crashed load leaves them."""
    return stored.join(ledger.select("source_file", "load_id").distinct(), ["source_file", "load_id"], "left_anti").select(*stored.columns)


ORPHAN_ROWS_SQL = """
SELECT * FROM stored_calls s
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.source_file = s.source_file AND l.load_id = s.load_id)
"""

CURRENT_ROWS_SQL = f"""
SELECT s.* FROM stored_calls s JOIN ({LEDGER_LATEST_SQL}) l ON s.source_file = l.source_file AND s.load_id = l.last_load_id
"""
