"""Reports over the call table, as jobs of ``(spark, base_dir)``.

``base_dir`` is the folder holding the tables as ``<name>.parquet``; the call
table is ``call_records``.  Each job reads it with its declared schema and
returns a lazy DataFrame.  Parameters keep the defaults of the requests:
N = 1800 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringback.operators import approx, calls, changedir, history, rings, traffic
from ringback.sources import tables


def _calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.call_records(spark, base_dir)


def scan_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six-column call table, read with its declared schema."""
    return tables.scan_calls(spark, tables.table_path(base_dir, "call_records"))


def epoch_to_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct capture time with its microsecond timestamp (half to even, never truncated)."""
    return calls.epoch_to_timestamp_table(_calls(spark, base_dir))


def drop_self_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call rows between two different, present numbers; the set detection starts from."""
    return calls.drop_self_calls(_calls(spark, base_dir))


def distinct_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct calls every report works on: time as a timestamp, repeats kept once."""
    return calls.distinct_calls(_calls(spark, base_dir))


def pair_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct number pair with its ordered form (lo, hi) and the sum-of-squares key."""
    return calls.pair_key(_calls(spark, base_dir))


def reciprocal_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call rows whose two numbers have each called the other at some time."""
    return calls.reciprocal_calls(_calls(spark, base_dir))


def previous_call_in_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct reciprocal call with the time of its pair's previous call."""
    return changedir.previous_call_in_pair(_calls(spark, base_dir))


def gap_flag(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """Each distinct reciprocal call with its previous call time and whether it came within N seconds."""
    return changedir.gap_flags(_calls(spark, base_dir), n_seconds)


def format_report_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct call time with the text the report export prints for it."""
    return calls.report_times(_calls(spark, base_dir))


def changedir_annotated(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """Every distinct call of a reciprocal pair with its pair key and flag, in time order."""
    return changedir.changedir_annotated(_calls(spark, base_dir), n_seconds)


def changedir_count(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """The 'count' request: how many calls came within N seconds of the pair's previous call."""
    return changedir.changedir_count(_calls(spark, base_dir), n_seconds)


def changedir_flagged(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """The flagged calls themselves."""
    return changedir.changedir_flagged(_calls(spark, base_dir), n_seconds)


def all_except_changedir(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """Every distinct call that is not flagged (one-way calls, self-calls, first calls, the rest)."""
    return changedir.all_except_changedir(_calls(spark, base_dir), n_seconds)


def changedir_flagged_compat(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """Flagged calls with pairs grouped by the sum-of-squares key, collisions included."""
    return changedir.changedir_flagged_compat(_calls(spark, base_dir), n_seconds)


def changedir_count_sweep(spark: SparkSession, base_dir: str, thresholds=changedir.DEFAULT_SWEEP) -> DataFrame:
    """Flagged-call counts for several thresholds in one pass, to choose N."""
    return changedir.changedir_count_sweep(_calls(spark, base_dir), thresholds)


def flagged_per_pair(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """Per reciprocal pair: distinct calls, flagged calls, first and last call time."""
    return changedir.flagged_per_pair(_calls(spark, base_dir), n_seconds)


def flagged_by_day(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """Per UTC day: distinct calls, reciprocal-pair calls and flagged calls."""
    return changedir.flagged_by_day(_calls(spark, base_dir), n_seconds)


def flag_chains(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """Bursts of quick successive calls per pair, with how long each lasted."""
    return changedir.flag_chains(_calls(spark, base_dir), n_seconds)


def callback_directions(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """Call-backs against repeat calls among calls that follow an earlier call of their pair."""
    return changedir.callback_directions(_calls(spark, base_dir), n_seconds)


def hot_pairs(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Number pairs holding more than a share of all distinct calls."""
    return changedir.hot_pairs(_calls(spark, base_dir), share)


def gap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps between successive calls of reciprocal pairs, binned on a log scale."""
    return changedir.gap_histogram(_calls(spark, base_dir))


def service_code_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct calls per UTC day and code combination."""
    return changedir.service_code_mix(_calls(spark, base_dir))


def reciprocal_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs with calls in both directions, with counts per direction."""
    return changedir.reciprocal_pairs(_calls(spark, base_dir))


def pair_call_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """All calls by number pair: rows, distinct calls, directions, self-call and reciprocal flags."""
    return changedir.pair_call_summary(_calls(spark, base_dir))


def group_num_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum-of-squares keys shared by different reciprocal pairs."""
    return changedir.group_num_collisions(_calls(spark, base_dir))


def top_callers(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k numbers placing the most distinct calls."""
    return changedir.top_callers(_calls(spark, base_dir), k)


def duplicate_call_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call rows stored more than once, with their number of copies."""
    return calls.duplicate_call_report(_calls(spark, base_dir))


def reciprocal_call_rings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers grouped into rings connected through reciprocal calling."""
    return rings.reciprocal_call_rings(_calls(spark, base_dir))


def approx_distinct_numbers_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct numbers per UTC day (HyperLogLog++)."""
    return approx.distinct_numbers_per_day(_calls(spark, base_dir))


def approx_gap_quantiles(spark: SparkSession, base_dir: str, probabilities=approx.DEFAULT_PROBABILITIES) -> DataFrame:
    """Approximate quantiles of the gaps between successive calls of reciprocal pairs."""
    return approx.gap_quantiles(_calls(spark, base_dir), probabilities)


def approx_top_callers(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Numbers placing more than a share of all calls."""
    return approx.top_callers(_calls(spark, base_dir), share)


def approx_changedir_count(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """The flagged-call count, from the same one-pass plan as the exact count."""
    return approx.changedir_count(_calls(spark, base_dir), n_seconds)


def learn_callback_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """A threshold N learned from the gap distribution of reciprocal pairs."""
    return approx.learn_callback_threshold(_calls(spark, base_dir))


def calling_bursts(spark: SparkSession, base_dir: str, window_seconds=traffic.DEFAULT_WINDOW, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """For each calling number the hour in which it called the most different numbers, and how many called back."""
    return traffic.calling_bursts(_calls(spark, base_dir), window_seconds, n_seconds)


def flag_timeline(spark: SparkSession, base_dir: str, n_seconds=changedir.DEFAULT_THRESHOLD) -> DataFrame:
    """When each reported call of the call store was loaded, first listed and first flagged."""
    return history.flag_timeline(tables.stored_calls(spark, base_dir), tables.load_ledger(spark, base_dir), n_seconds)
