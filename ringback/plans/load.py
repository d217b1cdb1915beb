"""Loading dump files into the call table, once per file, with a ledger and counters.

Storage layout under one folder (any Hadoop file system):

* ``calls/``     the call table: the six call columns plus ``source_file``,
  partitioned by ``load_id``.  Rows with a NULL ``source_file`` are base rows
  that did not come from a dump load.
* ``ledger/``    one row per file per load: ``source_file, load_id, loaded_at``.
* ``counters/``  per-file data-quality counters, partitioned by ``load_id``.
* ``rejects/``   files a load rejected, with the reason, partitioned by ``load_id``.
* ``quarantine/`` every line a load read that gave no call, with the reason, partitioned by ``load_id``.
* ``versions/``  names of folders that took the place of ``calls/``; the last one counts.
* ``archive/``   old calls taken out of the call table, partitioned by the ``version`` that no longer has them.

A load writes its rows into a fresh ``load_id`` partition first and appends
its ledger rows last.  Readers keep a dump file's rows only from the file's
latest ledger entry, so

* a crash between the two writes leaves rows no reader sees, and the rerun
  loads the file again under a new id (no duplicates);
* a forced reload supersedes the file's earlier rows instead of adding to them.

The all-or-nothing rule per file, the counters and the rejected-file report
come from :mod:`ringback.operators.cleaning`.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringback.operators import changedir, cleaning, history
from ringback.operators.calls import DISTINCT_CALLS_SQL
from ringback.session import ensure_checkpoint_dir, new_work_dir
from ringback.sources import dumps, schemas
from ringback.sources.schemas import CALL_COLUMNS


@dataclass(frozen=True)
class CallStore:
    """Folders of the call table, ledger, counters and rejects under ``root``."""

    root: str

    @property
    def calls(self) -> str:
        return f"{self.root}/calls"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def counters(self) -> str:
        return f"{self.root}/counters"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def versions(self) -> str:
        return f"{self.root}/versions"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"


@dataclass(frozen=True)
class LoadResult:
    """Outcome of one load.  Per-file detail is in the ledger, counters and rejects tables."""

    store: CallStore
    load_id: int
    missing_files: tuple[str, ...] = ()
    totals: dict[str, int] = field(default_factory=dict)  # counters over all lines read, taken in passing

    def loaded_files(self, spark: SparkSession) -> DataFrame:
        """Files this load added to the ledger."""
        return read_ledger(spark, self.store).where(F.col("load_id") == self.load_id).select("source_file")

    def rejected_files(self, spark: SparkSession) -> DataFrame:
        """Files this load rejected, with the reason and record counts."""
        return read_rejects(spark, self.store).where(F.col("load_id") == self.load_id).drop("load_id")

    def counters(self, spark: SparkSession) -> DataFrame:
        """Ingest counters of the files this load read."""
        return read_counters(spark, self.store).where(F.col("load_id") == self.load_id).drop("load_id")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Lines this load read that gave no call, with the reason."""
        return read_quarantine(spark, self.store).where(F.col("load_id") == self.load_id).drop("load_id")


_REJECT_SCHEMA = "source_file string, reason string, failed_records long, good_records long"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_ledger(spark: SparkSession, store: CallStore) -> DataFrame:
    if not _exists(spark, store.ledger):
        return dumps.empty_ledger(spark)
    return spark.read.schema(schemas.LEDGER).parquet(store.ledger)


def append_ledger(ledger_rows: DataFrame, store: CallStore) -> None:
    ledger_rows.select("source_file", "load_id", "loaded_at").write.mode("append").parquet(store.ledger)


def calls_folder(spark: SparkSession, store: CallStore) -> str:
    """Folder of the call table: the one the last compaction wrote, else ``calls/``."""
    if not _exists(spark, store.versions):
        return store.calls
    last = spark.read.schema("version long, name string").parquet(store.versions).agg(F.max_by("name", "version")).first()[0]
    return f"{store.root}/{last}" if last else store.calls


def read_stored_calls(spark: SparkSession, store: CallStore) -> DataFrame:
    """All stored call rows with ``source_file`` and ``load_id``, visible or not."""
    folder = calls_folder(spark, store)
    if not _exists(spark, folder):
        return spark.createDataFrame([], schemas.LOADED_CALLS)
    return spark.read.schema(schemas.LOADED_CALLS).parquet(folder)


def current_rows(spark: SparkSession, store: CallStore) -> DataFrame:
    """Rows that readers see, with ``source_file`` and ``load_id``: base rows and each file's current load."""
    stored = read_stored_calls(spark, store)
    return dumps.current_load_rows(stored, read_ledger(spark, store)).unionByName(stored.where(F.col("source_file").isNull()))


def read_call_table(spark: SparkSession, store: CallStore, with_source: bool = False) -> DataFrame:
    """The current call table: base rows plus each dump file's rows from its latest load."""
    return current_rows(spark, store).select(*CALL_COLUMNS, *(["source_file"] if with_source else []))


def compact_call_store(spark: SparkSession, store: CallStore) -> None:
    """Rewrite the call table without rows that no reader sees: those of crashed loads and of replaced ones.

    The new table is written whole beside the old one, and then a row in ``versions/`` makes it the current one.
    A run that breaks off before that leaves the old table in use; the old folder is never deleted here.  No load
    may run at the same time.
    """
    name = f"calls-{uuid.uuid4().hex[:12]}"
    current_rows(spark, store).write.partitionBy("load_id").parquet(f"{store.root}/{name}")
    _switch_version(spark, store, name)


def retire_old_calls(spark: SparkSession, store: CallStore, cutoff: dt.datetime) -> None:
    """Move calls before ``cutoff`` to the archive, but for the last one of each number to each other number.

    Calls from the cutoff on are flagged as before, also after further loads (see :func:`ringback.operators.history.with_place`).
    The archived rows and the new call table are both written whole before the new table becomes the current one; a
    run that breaks off leaves the old one in use, and what it archived is not read.  The old folder is never deleted
    here.  No load may run at the same time.
    """
    name = f"calls-{uuid.uuid4().hex[:12]}"
    placed = history.with_place(current_rows(spark, store), cutoff)
    stays = F.col("place") != history.ARCHIVED
    placed.where(~stays).drop("place").write.parquet(f"{store.archive}/version={name}")
    placed.where(stays).drop("place").write.partitionBy("load_id").parquet(f"{store.root}/{name}")
    _switch_version(spark, store, name)


def read_archive(spark: SparkSession, store: CallStore) -> DataFrame:
    """Calls that were moved out of the call table, with ``source_file`` and ``load_id``."""
    if not _exists(spark, store.archive) or not _exists(spark, store.versions):
        return spark.createDataFrame([], schemas.LOADED_CALLS)
    done = spark.read.schema("version long, name string").parquet(store.versions).select(F.col("name").alias("version"))
    schema = T.StructType([*schemas.LOADED_CALLS.fields, T.StructField("version", T.StringType())])
    return spark.read.schema(schema).parquet(store.archive).join(done, "version", "left_semi").drop("version")


def _switch_version(spark: SparkSession, store: CallStore, name: str) -> None:
    last = spark.read.schema("version long, name string").parquet(store.versions).agg(F.max("version")).first()[0] if _exists(spark, store.versions) else 0
    row = spark.createDataFrame([((last or 0) + 1, name)], "version long, name string")
    row.coalesce(1).write.mode("append").parquet(store.versions)


def seed_base_calls(calls: DataFrame, store: CallStore) -> None:
    """Store existing call rows as base rows (not from any dump load)."""
    (
        calls.select(*CALL_COLUMNS)
        .withColumn("source_file", F.lit(None).cast("string"))
        .withColumn("load_id", F.lit(0).cast("long"))
        .write.mode("append")
        .partitionBy("load_id")
        .parquet(calls_folder(calls.sparkSession, store))
    )


def _partition_ids(spark: SparkSession, path: str) -> list[int]:
    """``load_id`` values present as partition folders under ``path`` (a listing, no job)."""
    if not _exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("load_id="):
            ids.append(int(name[len("load_id="):]))
    return ids


def next_load_id(spark: SparkSession, store: CallStore) -> int:
    """One more than the largest load id in the ledger or in any stored table.

    Stored tables are checked too, so a load never writes into the folder of an
    earlier load that crashed before its ledger rows.
    """
    led = read_ledger(spark, store).agg(F.max("load_id")).first()[0] or 0
    stored = [i for path in (calls_folder(spark, store), store.calls, store.counters, store.rejects) for i in _partition_ids(spark, path)]
    return max([led, *stored]) + 1


def load_files(spark: SparkSession, files: DataFrame, lines: DataFrame, store: CallStore, repair: bool = False) -> LoadResult:
    """Load the files named in ``files`` (source_file) under a new load id, whatever the ledger says.

    A file may have no lines: it gives no calls but is recorded as loaded.  The lines are read and parsed once,
    into a work table that the counters, the rejected files, the calls and the quarantine come from.  The ledger
    rows go last: only after them do readers see the new calls.
    """
    ensure_checkpoint_dir(spark)
    files = files.select("source_file").distinct().checkpoint()
    parsed = new_work_dir(spark, "parsed-lines")
    totals = Observation()
    waiting = lines.select("value", "source_file").join(files, "source_file", "left_semi")
    cleaning.outcome_lines(waiting, repair).observe(totals, *cleaning.load_totals()).write.parquet(parsed)
    outcomes = spark.read.parquet(parsed)
    load_id = next_load_id(spark, store)

    def append(df: DataFrame, path: str) -> None:
        df.withColumn("load_id", F.lit(load_id).cast("long")).write.mode("append").partitionBy("load_id").parquet(path)

    append(cleaning.outcome_stats(outcomes), store.counters)
    stats = read_counters(spark, store).where(F.col("load_id") == load_id)
    rejected = stats.where(F.col("failed_records") > 0).select(
        "source_file",
        F.lit("value does not fit its column type").alias("reason"),
        "failed_records",
        F.col("records").alias("good_records"),
    )
    append(rejected, store.rejects)
    stored_rejects = read_rejects(spark, store).where(F.col("load_id") == load_id).select("source_file")
    accepted = outcomes.where("record").join(stored_rejects, on="source_file", how="left_anti")
    append(accepted.select(*CALL_COLUMNS, "source_file"), calls_folder(spark, store))
    append(cleaning.quarantined_lines(outcomes, stored_rejects), store.quarantine)

    now = dt.datetime.now(dt.timezone.utc)
    done = files.join(stored_rejects, on="source_file", how="left_anti")
    append_ledger(done.select("source_file", F.lit(load_id).cast("long").alias("load_id"), F.lit(now).alias("loaded_at")), store)
    return LoadResult(store, load_id, totals=totals.get)


def load_dump_files(
    spark: SparkSession,
    lines: DataFrame,
    store: CallStore,
    force: DataFrame | Iterable[str] = (),
    repair: bool = False,
) -> LoadResult:
    """Load every dump file of ``lines`` that is not in the ledger (or is named in ``force``)."""
    ensure_checkpoint_dir(spark)
    files = lines.select("source_file").distinct().checkpoint()
    if files.isEmpty():
        raise dumps.NoInputFiles("no dump file to load")
    plan = dumps.load_plan(files, read_ledger(spark, store), force)
    return load_files(spark, plan.where(F.col("action") == "load"), lines, store, repair)


def load_dump_directory(
    spark: SparkSession, listing: DataFrame, lines: DataFrame, store: CallStore, repair: bool = False
) -> DataFrame:
    """Load every finished dump of a directory listing that is not in the ledger; report each file's outcome.

    ``listing`` is as :func:`ringback.sources.dumps.list_dump_dir` gives it.  One row for each file: ``source_file``,
    ``outcome`` (``skipped``, ``rejected`` or ``loaded``), ``lines`` and the ``calls`` the load appended.  Files without
    lines are loaded too, so they do not wait for ever.  Fails if the listing has no finished dump.
    """
    ensure_checkpoint_dir(spark)
    files = dumps.scan_dump_dir(listing).select("source_file").distinct()
    known = read_ledger(spark, store).select("source_file", F.lit(True).alias("known")).distinct()
    files = files.join(known, "source_file", "left").checkpoint()
    result = load_files(spark, files.where("known is null"), lines, store, repair)
    one = F.count(F.lit(1)).cast("long")
    n_lines = lines.join(files, "source_file", "left_semi").groupBy("source_file").agg(one.alias("lines"))
    n_calls = loaded_rows(spark, store, result.load_id).groupBy("source_file").agg(one.alias("calls"))
    rejected = result.rejected_files(spark).select("source_file", F.lit(True).alias("rejected"))
    found = files.join(n_lines, "source_file", "left").join(n_calls, "source_file", "left").join(rejected, "source_file", "left")
    outcome = F.when(F.col("known"), "skipped").when(F.col("rejected"), "rejected").otherwise("loaded")
    return found.select("source_file", outcome.alias("outcome"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("lines", "calls")])


def load_and_list_new_flags(
    spark: SparkSession, lines: DataFrame, store: CallStore, n_seconds=changedir.DEFAULT_THRESHOLD
) -> DataFrame:
    """Load the waiting dump files, then list the calls, old ones included, that are flagged only since."""
    load_id = load_dump_files(spark, lines, store).load_id
    rows = current_rows(spark, store)
    return changedir.newly_flagged(rows.where(F.col("load_id") < load_id), rows.where(F.col("load_id") == load_id), n_seconds)


def read_counters(spark: SparkSession, store: CallStore) -> DataFrame:
    """Stored per-file counters of every load, with ``load_id``."""
    schema = T.StructType(
        schemas.COUNTERS.fields
        + [
            T.StructField("records", T.LongType()),
            T.StructField("failed_records", T.LongType()),
            T.StructField("load_id", T.LongType()),
        ]
    )
    if not _exists(spark, store.counters):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store.counters)


def read_quarantine(spark: SparkSession, store: CallStore) -> DataFrame:
    """Quarantined lines of every load: ``source_file, value, reason, load_id``."""
    schema = "source_file string, value string, reason string, load_id long"
    if not _exists(spark, store.quarantine):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store.quarantine)


def read_rejects(spark: SparkSession, store: CallStore) -> DataFrame:
    if not _exists(spark, store.rejects):
        return spark.createDataFrame([], _REJECT_SCHEMA + ", load_id long")
    return spark.read.schema(_REJECT_SCHEMA + ", load_id long").parquet(store.rejects)


def loaded_rows(spark: SparkSession, store: CallStore, load_id: int) -> DataFrame:
    """Rows a given load wrote, as ``(six call columns, source_file)``."""
    return read_stored_calls(spark, store).where(F.col("load_id") == load_id).select(*CALL_COLUMNS, "source_file")


def force_reload(
    spark: SparkSession, lines: DataFrame, store: CallStore, names: DataFrame | Iterable[str], repair: bool = False
) -> LoadResult:
    """Reload the named files whatever the ledger says; their earlier rows are superseded.

    Names without lines are reported as missing and load nothing.
    """
    ensure_checkpoint_dir(spark)
    present = lines.select("source_file").distinct().withColumn("present", F.lit(True))
    asked = dumps.file_names(spark, names).join(present, "source_file", "left").checkpoint()
    missing = tuple(r.source_file for r in asked.where("present is null").orderBy("source_file").collect())
    found = asked.where("present")
    if found.isEmpty():
        return LoadResult(store, 0, missing)
    return replace(load_files(spark, found, lines, store, repair), missing_files=missing)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named after the tables.
# ---------------------------------------------------------------------------

LOADED_ROWS_SQL = f"""
SELECT * FROM ({cleaning.LOAD_TYPED_CALLS_SQL})
WHERE source_file NOT IN (SELECT source_file FROM load_ledger)
"""

RELOADED_ROWS_SQL = f"""
SELECT * FROM ({cleaning.LOAD_TYPED_CALLS_SQL})
WHERE source_file IN (SELECT source_file FROM load_ledger)
"""

# The call table after a scheduled load: existing rows plus the newly loaded ones.
LOADED_CALL_TABLE_SQL = f"""(
SELECT idp_recieved, calling_number, called_number, event_type_bscm, service_key, ext_basic_service_code
FROM call_records
UNION ALL
SELECT idp_recieved, calling_number, called_number, event_type_bscm, service_key, ext_basic_service_code
FROM ({LOADED_ROWS_SQL}))"""

_SAME_CALL_SQL = " AND ".join(f"f.{c} IS NOT DISTINCT FROM c.{c}" for c in schemas.REPORT_COLUMNS)

NEW_FLAGS_SQL = f"""
SELECT f.*, EXISTS (SELECT 1 FROM ({DISTINCT_CALLS_SQL}) c WHERE {_SAME_CALL_SQL}) AS already_stored
FROM (SELECT * FROM ({changedir.flagged_calls_sql(LOADED_CALL_TABLE_SQL)}) EXCEPT SELECT * FROM ({changedir.FLAGGED_CALLS_SQL})) f
"""

LOADED_DIRECTORY_SQL = f"""
SELECT e.source_file,
       CASE WHEN e.source_file IN (SELECT source_file FROM load_ledger) THEN 'skipped'
            WHEN e.source_file IN (SELECT source_file FROM ({cleaning.REJECTED_FILES_SQL})) THEN 'rejected' ELSE 'loaded' END AS outcome,
       (SELECT count(*) FROM dump_lines d WHERE d.source_file = e.source_file) AS lines,
       (SELECT count(*) FROM ({LOADED_ROWS_SQL}) r WHERE r.source_file = e.source_file) AS calls
FROM ({dumps.DUMP_DIR_ENTRIES_SQL}) e
"""

LOAD_AND_COUNT_SQL = changedir.flagged_count_sql(LOADED_CALL_TABLE_SQL)
