"""Report exports: headerless comma-separated text, as the request handler writes it.

A line joins the call time (UTC, ``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00``), the
two numbers and the three codes with commas.  Any NULL prints as ``None``;
text is copied unchanged and never quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringback.functions.timeconv import report_time_text
from ringback.operators import calls as call_ops
from ringback.operators import changedir
from ringback.plans.files import write_report_text
from ringback.sources import tables

NULL_TEXT = "None"


def report_line(df: DataFrame) -> Column:
    """The export line of a report row ``(ce_ts, calling, called, three codes)``."""

    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit(NULL_TEXT))

    return F.concat_ws(
        ",",
        text(report_time_text("ce_ts")),
        text(F.col("calling_number")),
        text(F.col("called_number")),
        text(F.col("event_type_bscm").cast("string")),
        text(F.col("service_key").cast("string")),
        text(F.col("ext_basic_service_code").cast("string")),
    )


def report_lines(report: DataFrame, sort: bool = False) -> DataFrame:
    """Report rows as export lines (``line``); with ``sort`` ordered by time then caller, NULLs last."""
    if sort:
        report = report.orderBy(F.col("ce_ts").asc_nulls_last(), F.col("calling_number").asc_nulls_last())
    return report.select(report_line(report).alias("line"))


def export_report_csv(report: DataFrame, out_dir: str, sort: bool = False) -> None:
    """Write report rows as headerless text lines into the folder ``out_dir``."""
    if sort:
        lines = report.select(
            report_line(report).alias("line"), F.col("ce_ts").alias("_t"), F.col("calling_number").alias("_c")
        )
        write_report_text(lines, out_dir, "line", [F.col("_t").asc_nulls_last(), F.col("_c").asc_nulls_last()])
    else:
        write_report_text(report.select(report_line(report).alias("line")), out_dir)


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read an export folder back as ``line`` rows."""
    return spark.read.option("lineSep", "\n").text(out_dir).select(F.col("value").alias("line"))


def export_changedir_flagged(spark: SparkSession, base_dir: str, out_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> None:
    """The 'changedir' request: write the flagged calls to ``out_dir``."""
    n = changedir.threshold_seconds(n_seconds)
    export_report_csv(changedir.changedir_flagged(tables.call_records(spark, base_dir), n), out_dir)


def export_all_except_changedir(
    spark: SparkSession, base_dir: str, out_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD
) -> None:
    """The 'all' request: write every distinct call that is not flagged to ``out_dir``."""
    n = changedir.threshold_seconds(n_seconds)
    export_report_csv(changedir.all_except_changedir(tables.call_records(spark, base_dir), n), out_dir)


def export_distinct_calls(spark: SparkSession, base_dir: str, out_dir: str, sort: bool = False) -> None:
    """Write the distinct calls as export lines to ``out_dir``."""
    export_report_csv(call_ops.distinct_calls(tables.call_records(spark, base_dir)), out_dir, sort)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the export lines.
# ---------------------------------------------------------------------------


def _lines_sql(rows_sql: str) -> str:
    return f"""
SELECT concat_ws(',',
  coalesce(strftime(ce_ts, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(ce_ts) % 1000000 <> 0
                   THEN '.' || lpad(CAST(microsecond(ce_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
           || '+00:00', 'None'),
  coalesce(calling_number, 'None'), coalesce(called_number, 'None'),
  coalesce(CAST(event_type_bscm AS VARCHAR), 'None'), coalesce(CAST(service_key AS VARCHAR), 'None'),
  coalesce(CAST(ext_basic_service_code AS VARCHAR), 'None')) AS line
FROM ({rows_sql})
"""


EXPORT_DISTINCT_CALLS_SQL = _lines_sql(call_ops.DISTINCT_CALLS_SQL)
EXPORT_FLAGGED_SQL = _lines_sql(changedir.FLAGGED_CALLS_SQL)
EXPORT_ALL_EXCEPT_SQL = _lines_sql(changedir.ALL_EXCEPT_FLAGGED_SQL)
