"""Dump-line, directory and ledger jobs of ``(spark, base_dir)``.

``base_dir`` holds the tables ``dump_lines``, ``dump_files`` and
``load_ledger`` as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ringback.operators import cleaning
from ringback.sources import dumps, tables


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.dump_lines(spark, base_dir)


def scan_dump_dir(
    spark: SparkSession, base_dir: str, directory: str = dumps.DEFAULT_DIRECTORY, suffix: str = dumps.DEFAULT_SUFFIX
) -> DataFrame:
    """Dump files a run takes from ``directory``; fails when there is none."""
    return dumps.scan_dump_dir(tables.dump_files(spark, base_dir), directory, suffix)


def split_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dump line with its comma-separated fields."""
    return cleaning.split_fields(_lines(spark, base_dir))


def classify_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dump line with its validation status."""
    return cleaning.classify_lines(_lines(spark, base_dir))


def repair_surplus_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of seven or eight fields, repaired and validated again."""
    return cleaning.repair_surplus_fields(_lines(spark, base_dir))


def normalize_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw number of the good lines with its normal form and outcome."""
    return cleaning.normalize_numbers(_lines(spark, base_dir))


def clean_records(spark: SparkSession, base_dir: str, repair: bool = False) -> DataFrame:
    """Each good line as a clean record with both numbers normalised."""
    return cleaning.clean_records(_lines(spark, base_dir), repair)


def ingest_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dump file: the data-quality counters of a load."""
    return cleaning.ingest_counters(_lines(spark, base_dir))


def ingest_counters_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-run totals of the data-quality counters."""
    return cleaning.ingest_counters_total(_lines(spark, base_dir))


def load_typed_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean records typed for the call table, all or nothing per file."""
    return cleaning.load_typed_calls(_lines(spark, base_dir))


def late_dump_lines(spark: SparkSession, base_dir: str, hours: float = 1.0) -> DataFrame:
    """Good dump lines more than ``hours`` older than their file's median capture time."""
    return cleaning.late_dump_lines(_lines(spark, base_dir), hours)


def rejected_dump_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump files a load would reject, with failing and good record counts."""
    return cleaning.rejected_dump_files(_lines(spark, base_dir))


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dump line that does not become a call, with the reason."""
    return cleaning.quarantine_bad_lines(_lines(spark, base_dir))


def bad_numbers_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw numbers that become the malformed-number stand-in, with where they occur."""
    return cleaning.bad_numbers_list(_lines(spark, base_dir))


def load_once(spark: SparkSession, base_dir: str, force: Iterable[str] = ()) -> DataFrame:
    """Which dump files a load takes, given the ledger and a list of forced names."""
    return dumps.load_plan(_lines(spark, base_dir), tables.load_ledger(spark, base_dir), force)


def ledger_latest_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current load state per file from the ledger."""
    return dumps.ledger_latest_loads(tables.load_ledger(spark, base_dir))


def pending_dump_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump files in the directory still waiting to be loaded, with their line counts."""
    return dumps.pending_dump_files(
        tables.dump_files(spark, base_dir), tables.load_ledger(spark, base_dir), _lines(spark, base_dir)
    )


def orphan_load_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows of loads that broke off before the ledger named them, for clean-up."""
    return dumps.orphan_load_rows(tables.stored_calls(spark, base_dir), tables.load_ledger(spark, base_dir))
