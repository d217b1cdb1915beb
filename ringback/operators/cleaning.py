"""Validation, normalisation and typing of dump lines, with data-quality counters.

Input is a DataFrame of dump lines ``(value, source_file)``, one row per line.
A line is end-stripped and split on commas (:mod:`ringback.functions.fields`),
classified by its field count, and each good line becomes a clean record with
both numbers normalised.  Typing the clean record for the call table is all or
nothing per file: a file with any record that does not fit its column types is
rejected whole.

Per-file aggregates group by ``source_file`` with map-side partial aggregation,
so a very large file does not load one task.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringback.functions import fields as fx
from ringback.functions.numbers import BAD, NO_NEED, NORMALIZED, normalize_number, normalize_outcome
from ringback.session import ensure_checkpoint_dir
from ringback.sources.schemas import CALL_COLUMNS, COUNTER_COLUMNS


def _f(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, computed before and apart from whatever reads them, as in :func:`parsed_lines`.

    One expression for all that a line gives makes a Java method so large that it is never compiled to machine code.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _with_typed_fields(lines: DataFrame) -> DataFrame:
    """Lines with the six typed call columns of their ``fields``, and ``failed``: whether a value does not fit its column type."""
    t = _with_computed(lines, idp_recieved=fx.typed_epoch(_f(0)))
    t = _with_computed(
        t, event_type_bscm=fx.typed_code(_f(3)), service_key=fx.typed_code(_f(4)), ext_basic_service_code=fx.typed_code(_f(5))
    )
    t = _with_computed(t, calling_number=normalize_number(_f(1)))
    t = _with_computed(t, called_number=normalize_number(_f(2)))
    typed = {0: "idp_recieved", 3: "event_type_bscm", 4: "service_key", 5: "ext_basic_service_code"}
    return t.withColumn("failed", reduce(or_, (fx.fails(_f(i), F.col(name)) for i, name in typed.items())))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``fields``, ``n_fields`` and ``status``.

    Each line is split exactly once.  The parsed columns come out of a
    one-row generator (``inline``), which the optimizer does not look through,
    so later filters on ``status`` or on typed fields read the parsed columns
    instead of repeating the split inside every filter condition.
    """
    split = lines.select("*", fx.split_fields("value").alias("_fields"))
    fields = F.col("_fields")
    parsed = F.struct(
        fields.alias("fields"),
        F.size(fields).alias("n_fields"),
        fx.line_status(fields).alias("status"),
    )
    return split.select(*lines.columns, F.inline(F.array(parsed)))


def split_fields(lines: DataFrame) -> DataFrame:
    """Each line with its comma-separated ``fields`` and their count."""
    p = parsed_lines(lines)
    return p.select("source_file", "value", "fields", "n_fields")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its validation status: good, too_short, surplus or too_long."""
    return parsed_lines(lines).select("source_file", "value", "n_fields", "status")


def repair_surplus_fields(lines: DataFrame) -> DataFrame:
    """Lines of seven or eight fields with the surplus fields deleted, then validated again."""
    p = parsed_lines(lines).where(F.col("status") == fx.SURPLUS)
    r = p.withColumn("rfields", fx.repair_fields(F.col("fields")))
    return r.select(
        "source_file",
        "value",
        F.array_join("rfields", ",").alias("repaired"),
        F.when(F.array_contains("rfields", ""), F.lit(fx.TOO_SHORT)).otherwise(F.lit(fx.GOOD)).alias("status"),
    )


def good_lines(lines: DataFrame, repair: bool = False) -> DataFrame:
    """Lines that become records, with their (repaired) ``fields``.

    Without repair these are the good lines.  With repair, surplus lines whose
    repaired fields are all present are added.
    """
    p = parsed_lines(lines)
    if not repair:
        return p.where(F.col("status") == fx.GOOD)
    p = p.withColumn(
        "fields", F.when(F.col("status") == fx.SURPLUS, fx.repair_fields(F.col("fields"))).otherwise(F.col("fields"))
    )
    return p.where(F.col("status").isin(fx.GOOD, fx.SURPLUS) & ~F.array_contains("fields", ""))


def clean_records(lines: DataFrame, repair: bool = False) -> DataFrame:
    """Each good line as ``record``: field one, the two normalised numbers, fields four to six."""
    g = good_lines(lines, repair)
    record = F.concat_ws(
        ",", _f(0), normalize_number(_f(1)), normalize_number(_f(2)), _f(3), _f(4), _f(5)
    )
    return g.select("source_file", record.alias("record"))


def number_cells(lines: DataFrame) -> DataFrame:
    """Fields two and three of every good line, one row each: ``source_file``, ``raw``."""
    g = good_lines(lines)
    return g.select("source_file", F.explode(F.array(_f(1), _f(2))).alias("raw"))


def normalize_numbers(lines: DataFrame) -> DataFrame:
    """One row per distinct raw number of the good lines, with its normal form and outcome."""
    raw = number_cells(lines).select("raw").distinct()
    return raw.select("raw", normalize_number("raw").alias("normalized"), normalize_outcome("raw").alias("outcome"))


def bad_numbers_list(lines: DataFrame) -> DataFrame:
    """Raw numbers that become the malformed-number stand-in, with occurrences and files."""
    cells = number_cells(lines).where(normalize_outcome("raw") == BAD)
    return cells.groupBy("raw").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences"),
        F.count_distinct("source_file").cast("long").alias("files"),
    )


def _lines_with_outcomes(lines: DataFrame) -> DataFrame:
    """:func:`parsed_lines` with the outcomes of the two numbers of a good line, NULL for other lines."""
    is_good = F.col("status") == fx.GOOD
    return _with_computed(
        parsed_lines(lines),
        calling_outcome=F.when(is_good, normalize_outcome(_f(1))),
        called_outcome=F.when(is_good, normalize_outcome(_f(2))),
    )


def _counter_aggs() -> list[Column]:
    """The ingest counters, over rows of :func:`_lines_with_outcomes`."""
    st = F.col("status")
    is_good = st == fx.GOOD
    o1, o2 = F.col("calling_outcome"), F.col("called_outcome")

    def numbers(outcome: str) -> Column:
        return (F.count_if(o1 == outcome) + F.count_if(o2 == outcome)).cast("long")

    return [
        F.count_if(is_good).cast("long").alias("good_record"),
        F.count_if(st == fx.TOO_SHORT).cast("long").alias("bad_record_too_short"),
        F.count_if(st == fx.TOO_LONG).cast("long").alias("bad_record_too_long"),
        F.count_if(st == fx.SURPLUS).cast("long").alias("surplus_fields"),
        numbers(NORMALIZED).alias("normalized_numbers"),
        numbers(NO_NEED).alias("no_need_normalization"),
        numbers(BAD).alias("bad_numbers"),
        # Release causes are not part of a call-setup dump, so nothing is counted here.
        F.lit(0).cast("long").alias("bad_release_code"),
    ]


def ingest_counters(lines: DataFrame) -> DataFrame:
    """Per dump file: line outcomes and number outcomes, the data-quality counters of a load."""
    return _lines_with_outcomes(lines).groupBy("source_file").agg(*_counter_aggs())


def ingest_counters_total(lines: DataFrame) -> DataFrame:
    """Whole-run totals of the counters, plus the number of files."""
    return _lines_with_outcomes(lines).agg(
        F.count_distinct("source_file").cast("long").alias("files"), *_counter_aggs()
    ).select("files", *COUNTER_COLUMNS)


def outcome_lines(lines: DataFrame, repair: bool = False) -> DataFrame:
    """Every line, all its columns kept, with what a load has to know of it.

    ``status``; ``calling_outcome`` and ``called_outcome`` of a good line's numbers; ``record``, whether the line
    becomes a record (with ``repair`` also when its repaired fields do); ``failed``, whether a record has a value
    that does not fit its column type; and the six typed call columns, NULL unless it is a record.
    """
    p = _lines_with_outcomes(lines)
    if repair:
        p = p.withColumn("fields", F.when(F.col("status") == fx.SURPLUS, fx.repair_fields(F.col("fields"))).otherwise(F.col("fields")))
    record = (F.size("fields") == 6) & ~F.array_contains("fields", "")
    p = p.withColumn("record", record).withColumn("fields", F.when(F.col("record"), F.col("fields")))
    return _with_typed_fields(p).select(
        *lines.columns,
        "status",
        "calling_outcome",
        "called_outcome",
        "record",
        (F.col("record") & F.coalesce(F.col("failed"), F.lit(False))).alias("failed"),
        *CALL_COLUMNS,
    )


def outcome_stats(outcomes: DataFrame) -> DataFrame:
    """Per file of :func:`outcome_lines`: the ingest counters, its ``records`` and the ``failed_records`` among them."""
    return outcomes.groupBy("source_file").agg(
        *_counter_aggs(),
        F.count_if("record").cast("long").alias("records"),
        F.count_if("failed").cast("long").alias("failed_records"),
    )


def load_totals() -> list[Column]:
    """Totals over rows of :func:`outcome_lines`, to observe while they are written: the counters, ``records``, ``failed_records``."""
    return [
        *_counter_aggs(),
        F.count_if("record").alias("records"),
        F.count_if("failed").alias("failed_records"),
    ]


def file_stats(lines: DataFrame, repair: bool = False) -> DataFrame:
    """:func:`outcome_stats` of dump lines."""
    return outcome_stats(outcome_lines(lines, repair))


def typed_records(lines: DataFrame, repair: bool = False) -> DataFrame:
    """Good lines typed for the call table, with ``failed`` true where a value does not fit."""
    return _with_typed_fields(good_lines(lines, repair)).select("source_file", "value", *CALL_COLUMNS, "failed")


def rejected_files(typed: DataFrame) -> DataFrame:
    """Files with at least one record that fails typing: ``source_file``."""
    return typed.where(F.col("failed")).select("source_file").distinct()


def accepted_records(typed: DataFrame) -> DataFrame:
    """Typed records of files with no failing record (all or nothing per file)."""
    return typed.join(rejected_files(typed), on="source_file", how="left_anti")


def load_typed_calls(lines: DataFrame) -> DataFrame:
    """Clean records of accepted files as call-table rows, with their ``source_file``."""
    return accepted_records(typed_records(lines)).select(*CALL_COLUMNS, "source_file")


def late_dump_lines(lines: DataFrame, hours: float = 1.0) -> DataFrame:
    """Good lines whose capture time is more than ``hours`` older than their file's median time.

    Such lines come from replayed or delayed captures.  The per-file median is
    a mergeable quantile sketch (``percentile_approx``), so a very large file
    is summarised by partial aggregation, not in one task.  The medians are
    stored before the join, so that Spark can split such a file there too.
    Columns: ``source_file``, ``value``, ``idp_recieved`` and ``behind_seconds``.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    t = typed_records(lines).where(F.col("idp_recieved").isNotNull())
    medians = t.groupBy("source_file").agg(
        F.percentile_approx("idp_recieved", 0.5, 10_000).alias("_median")
    ).checkpoint()
    behind = F.col("_median") - F.col("idp_recieved")
    return (
        t.join(medians, on="source_file")
        .where(behind > F.lit(float(hours) * 3600.0))
        .select("source_file", "value", "idp_recieved", behind.alias("behind_seconds"))
    )


def rejected_dump_files(lines: DataFrame) -> DataFrame:
    """Files a load would reject: failing records and good records per file."""
    t = typed_records(lines)
    g = t.groupBy("source_file").agg(
        F.count_if("failed").cast("long").alias("failed_records"),
        F.count(F.lit(1)).cast("long").alias("good_records"),
    )
    return g.where(F.col("failed_records") > 0)


def quarantined_lines(outcomes: DataFrame, rejected: DataFrame) -> DataFrame:
    """Lines of :func:`outcome_lines` that give no call, given the rejected files (``source_file``), with the reason.

    Reasons: the line status for lines that do not become records; ``type_error``
    for a record whose own fields fail typing; ``file_rejected`` for the other
    records of a rejected file.
    """
    marked = outcomes.join(rejected.select("source_file", F.lit(True).alias("rejected")), "source_file", "left")
    reason = F.when(~F.col("record"), F.col("status")).when(F.col("failed"), F.lit("type_error")).otherwise(F.lit("file_rejected"))
    return marked.where(~F.col("record") | F.col("rejected")).select("source_file", "value", reason.alias("reason"))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every line that does not become a call, with the reason.

    Reasons: the line status for lines that are not good; ``type_error`` for a
    good line whose own fields fail typing; ``file_rejected`` for the other good
    lines of a rejected file.
    """
    p = parsed_lines(lines)
    bad = p.where(F.col("status") != fx.GOOD).select("source_file", "value", F.col("status").alias("reason"))
    t = typed_records(lines)
    in_rejected = t.join(rejected_files(t), on="source_file", how="left_semi")
    held = in_rejected.select(
        "source_file",
        "value",
        F.when(F.col("failed"), F.lit("type_error")).otherwise(F.lit("file_rejected")).alias("reason"),
    )
    return bad.unionByName(held)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view ``dump_lines``.
# ---------------------------------------------------------------------------

_STRIP_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

def parsed_lines_sql(lines: str = "dump_lines") -> str:
    """Lines of relation ``lines`` with ``fields``, ``n_fields`` and ``status``."""
    return f"""
SELECT source_file, value, fields, CAST(len(fields) AS INTEGER) AS n_fields,
       CASE WHEN len(fields) = 6 AND NOT list_contains(fields, '') THEN 'good'
            WHEN len(fields) = 6 THEN 'too_short'
            WHEN len(fields) IN (7, 8) THEN 'surplus'
            ELSE 'too_long' END AS status
FROM (SELECT source_file, value, string_split(trim(value, {_STRIP_SQL}), ',') AS fields FROM {lines})
"""


PARSED_LINES_SQL = parsed_lines_sql()


def _stripped_sql(raw: str) -> str:
    return f"(CASE WHEN suffix({raw}, 'F') THEN left({raw}, length({raw}) - 1) ELSE {raw} END)"


def normalized_sql(raw: str) -> str:
    s = _stripped_sql(raw)
    return (
        f"(CASE WHEN strlen({s}) = 11 AND starts_with({s}, '8') THEN '7' || substr({s}, 2) "
        f"WHEN strlen({s}) = 11 THEN {s} WHEN strlen({s}) = 10 THEN '7' || {s} "
        f"WHEN {raw} IS NOT NULL THEN '77777777777' END)"
    )


def outcome_sql(raw: str) -> str:
    s = _stripped_sql(raw)
    return (
        f"(CASE WHEN strlen({s}) = 11 AND starts_with({s}, '8') THEN 'normalized' "
        f"WHEN strlen({s}) = 11 THEN 'no_need' WHEN strlen({s}) = 10 THEN 'normalized' "
        f"WHEN {raw} IS NOT NULL THEN 'bad' END)"
    )


def _epoch_ok_sql(f: str) -> str:
    return (
        f"({f} = '\\N' OR (regexp_full_match({f}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({f} AS DOUBLE))))"
    )


def _code_ok_sql(f: str) -> str:
    return f"({f} = '\\N' OR (regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS SMALLINT) IS NOT NULL))"


def _code_sql(f: str) -> str:
    return f"(CASE WHEN {f} <> '\\N' THEN TRY_CAST({f} AS SMALLINT) END)"


SPLIT_FIELDS_SQL = f"SELECT source_file, value, fields, n_fields FROM ({PARSED_LINES_SQL})"

CLASSIFY_LINES_SQL = f"SELECT source_file, value, n_fields, status FROM ({PARSED_LINES_SQL})"

REPAIR_SURPLUS_SQL = f"""
SELECT source_file, value, array_to_string(r, ',') AS repaired,
       CASE WHEN list_contains(r, '') THEN 'too_short' ELSE 'good' END AS status
FROM (SELECT source_file, value,
             CASE WHEN n_fields = 7 THEN fields[1:3] || fields[5:7]
                  ELSE fields[1:2] || fields[4:4] || fields[6:8] END AS r
      FROM ({PARSED_LINES_SQL}) WHERE status = 'surplus')
"""

_NUMBER_CELLS_SQL = f"""
SELECT source_file, unnest([fields[2], fields[3]]) AS raw FROM ({PARSED_LINES_SQL}) WHERE status = 'good'
"""

NORMALIZE_NUMBERS_SQL = f"""
SELECT raw, {normalized_sql('raw')} AS normalized, {outcome_sql('raw')} AS outcome
FROM (SELECT DISTINCT raw FROM ({_NUMBER_CELLS_SQL}))
"""

BAD_NUMBERS_SQL = f"""
SELECT raw, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM ({_NUMBER_CELLS_SQL}) WHERE {outcome_sql('raw')} = 'bad' GROUP BY raw
"""

CLEAN_RECORDS_SQL = f"""
SELECT source_file, concat_ws(',', fields[1], {normalized_sql('fields[2]')}, {normalized_sql('fields[3]')},
                              fields[4], fields[5], fields[6]) AS record
FROM ({PARSED_LINES_SQL}) WHERE status = 'good'
"""

_COUNTERS_SELECT = f"""
  CAST(count(*) FILTER (WHERE status = 'good') AS BIGINT) AS good_record,
  CAST(count(*) FILTER (WHERE status = 'too_short') AS BIGINT) AS bad_record_too_short,
  CAST(count(*) FILTER (WHERE status = 'too_long') AS BIGINT) AS bad_record_too_long,
  CAST(count(*) FILTER (WHERE status = 'surplus') AS BIGINT) AS surplus_fields,
  CAST(count(*) FILTER (WHERE status = 'good' AND {outcome_sql('fields[2]')} = 'normalized')
     + count(*) FILTER (WHERE status = 'good' AND {outcome_sql('fields[3]')} = 'normalized') AS BIGINT) AS normalized_numbers,
  CAST(count(*) FILTER (WHERE status = 'good' AND {outcome_sql('fields[2]')} = 'no_need')
     + count(*) FILTER (WHERE status = 'good' AND {outcome_sql('fields[3]')} = 'no_need') AS BIGINT) AS no_need_normalization,
  CAST(count(*) FILTER (WHERE status = 'good' AND {outcome_sql('fields[2]')} = 'bad')
     + count(*) FILTER (WHERE status = 'good' AND {outcome_sql('fields[3]')} = 'bad') AS BIGINT) AS bad_numbers,
  CAST(0 AS BIGINT) AS bad_release_code
"""

INGEST_COUNTERS_SQL = f"SELECT source_file, {_COUNTERS_SELECT} FROM ({PARSED_LINES_SQL}) GROUP BY source_file"

INGEST_COUNTERS_TOTAL_SQL = (
    f"SELECT CAST(count(DISTINCT source_file) AS BIGINT) AS files, {_COUNTERS_SELECT} FROM ({PARSED_LINES_SQL})"
)

def typed_sql(lines: str = "dump_lines") -> str:
    """Good lines of relation ``lines`` typed for the call table, with ``failed``."""
    return f"""
SELECT source_file, value,
       CASE WHEN fields[1] <> '\\N' THEN TRY_CAST(fields[1] AS DOUBLE) END AS idp_recieved,
       {normalized_sql('fields[2]')} AS calling_number, {normalized_sql('fields[3]')} AS called_number,
       {_code_sql('fields[4]')} AS event_type_bscm, {_code_sql('fields[5]')} AS service_key,
       {_code_sql('fields[6]')} AS ext_basic_service_code,
       NOT ({_epoch_ok_sql('fields[1]')} AND {_code_ok_sql('fields[4]')} AND {_code_ok_sql('fields[5]')}
            AND {_code_ok_sql('fields[6]')}) AS failed
FROM ({parsed_lines_sql(lines)}) WHERE status = 'good'
"""


def load_typed_calls_sql(lines: str = "dump_lines") -> str:
    """Typed rows of the accepted files of relation ``lines``."""
    return f"""
WITH t AS ({typed_sql(lines)})
SELECT idp_recieved, calling_number, called_number, event_type_bscm, service_key, ext_basic_service_code, source_file
FROM t WHERE source_file NOT IN (SELECT source_file FROM t WHERE failed)
"""


_TYPED_SQL = typed_sql()
LOAD_TYPED_CALLS_SQL = load_typed_calls_sql()

REJECTED_FILES_SQL = f"""
SELECT source_file, CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_records,
       CAST(count(*) AS BIGINT) AS good_records
FROM ({_TYPED_SQL}) GROUP BY source_file HAVING count(*) FILTER (WHERE failed) > 0
"""

QUARANTINE_SQL = f"""
WITH t AS ({_TYPED_SQL})
SELECT source_file, value, status AS reason FROM ({PARSED_LINES_SQL}) WHERE status <> 'good'
UNION ALL
SELECT source_file, value, CASE WHEN failed THEN 'type_error' ELSE 'file_rejected' END AS reason
FROM t WHERE source_file IN (SELECT source_file FROM t WHERE failed)
"""
