"""Reference SQL (DuckDB dialect) for the final results of the streams.

Each states what a stream holds once every file has arrived, over views named
after the tables.
"""

from ringback.operators.calls import epoch_micros_sql
from ringback.operators.cleaning import INGEST_COUNTERS_SQL, LOAD_TYPED_CALLS_SQL
from ringback.sources.dumps import DUMP_DIR_ENTRIES_SQL

STREAMED_ROWS_SQL = f"""
SELECT * FROM ({LOAD_TYPED_CALLS_SQL})
WHERE source_file NOT IN (SELECT source_file FROM load_ledger)
  AND source_file IN (SELECT source_file FROM ({DUMP_DIR_ENTRIES_SQL}))
"""

STREAMED_COUNTERS_SQL = f"""
SELECT * FROM ({INGEST_COUNTERS_SQL})
WHERE source_file IN (SELECT source_file FROM ({DUMP_DIR_ENTRIES_SQL}))
"""

HOURLY_VOLUME_SQL = f"""
SELECT make_timestamp(us - us % 3600000000) AS hour, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(DISTINCT calling_number) AS BIGINT) AS callers
FROM (SELECT {epoch_micros_sql('idp_recieved')} AS us, calling_number FROM call_records)
WHERE us IS NOT NULL GROUP BY 1
"""
