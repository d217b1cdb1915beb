"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ringback.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def scan_calls(spark: SparkSession, path: str) -> DataFrame:
    """Scan the six-column call table at ``path`` (a Parquet file or folder).

    The schema is declared, so a scan never infers types, and extra columns a
    writer may have added (such as ``source_file`` or ``load_id``) are pruned.
    """
    return spark.read.schema(schemas.CALLS).parquet(path)


def call_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "call_records")


def dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dump_lines")


def dump_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dump_files")


def load_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_ledger")


def signal_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "signal_messages")


def stored_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The call store: each call row with the dump file and the load that wrote it."""
    return spark.read.schema(schemas.LOADED_CALLS).parquet(table_path(base_dir, "stored_calls"))
