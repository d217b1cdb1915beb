"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

# Column names of the call table.  Two of them keep their historical spelling
# ("recieved", "bscm") so existing data lines up.
CALL_COLUMNS = [
    "idp_recieved",
    "calling_number",
    "called_number",
    "event_type_bscm",
    "service_key",
    "ext_basic_service_code",
]
CODE_COLUMNS = ["event_type_bscm", "service_key", "ext_basic_service_code"]

CALLS = T.StructType(
    [
        T.StructField("idp_recieved", T.DoubleType()),
        T.StructField("calling_number", T.StringType()),
        T.StructField("called_number", T.StringType()),
        T.StructField("event_type_bscm", T.ShortType()),
        T.StructField("service_key", T.ShortType()),
        T.StructField("ext_basic_service_code", T.ShortType()),
    ]
)

# The call table as the loader appends it: each row remembers its dump file and load.
LOADED_CALLS = T.StructType(
    CALLS.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("load_id", T.LongType()),
    ]
)

# Report rows: the call time as a timestamp, then the five other call columns.
REPORT_COLUMNS = ["ce_ts"] + CALL_COLUMNS[1:]

DUMP_LINES = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

DUMP_FILES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("directory", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

COUNTER_COLUMNS = [
    "good_record",
    "bad_record_too_short",
    "bad_record_too_long",
    "surplus_fields",
    "normalized_numbers",
    "no_need_normalization",
    "bad_numbers",
    "bad_release_code",
]

COUNTERS = T.StructType(
    [T.StructField("source_file", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTER_COLUMNS]
)

_STR_LIST = T.ArrayType(T.StringType())
_INT_LIST = T.ArrayType(T.IntegerType())

SIGNAL_MESSAGES = T.StructType(
    [
        T.StructField("capture_file", T.StringType()),
        T.StructField("frame_number", T.LongType()),
        T.StructField("frame_time_epoch", T.DoubleType()),
        T.StructField("calling_party", _STR_LIST),
        T.StructField("called_party_e164", _STR_LIST),
        T.StructField("called_party_bcd", _STR_LIST),
        T.StructField("event_type_bcsm", _INT_LIST),
        T.StructField("service_key", _INT_LIST),
        T.StructField("op_code", _INT_LIST),
        T.StructField("event_type_sms", _INT_LIST),
        T.StructField("ext_basic_service_code", _INT_LIST),
        T.StructField("call_reference", _STR_LIST),
        T.StructField("attempt_elapsed", _INT_LIST),
        T.StructField("release_cause", _STR_LIST),
    ]
)

TABLES = {
    "call_records": CALLS,
    "dump_lines": DUMP_LINES,
    "dump_files": DUMP_FILES,
    "load_ledger": LEDGER,
    "signal_messages": SIGNAL_MESSAGES,
}
