"""Column layouts of the server log, the audit events and the load ledger.

PostgreSQL's ``csvlog`` format writes 26 positional fields per record. Raw
records keep every field as the text found in the file; typed records carry
the types below. Histories add lineage columns to the typed layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 csvlog fields in file order, with their typed Spark type.
LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("log_time_ist", T.TimestampNTZType()),
    ("user_name", T.StringType()),
    ("database_name", T.StringType()),
    ("process_id", T.IntegerType()),
    ("connection_from", T.StringType()),
    ("session_id", T.StringType()),
    ("session_line_num", T.LongType()),
    ("command_tag", T.StringType()),
    ("session_start_time_ist", T.TimestampNTZType()),
    ("virtual_transaction_id", T.StringType()),
    ("transaction_id", T.LongType()),
    ("error_severity", T.StringType()),
    ("sql_state_code", T.StringType()),
    ("message", T.StringType()),
    ("detail", T.StringType()),
    ("hint", T.StringType()),
    ("internal_query", T.StringType()),
    ("internal_query_pos", T.IntegerType()),
    ("context", T.StringType()),
    ("query", T.StringType()),
    ("query_pos", T.IntegerType()),
    ("location", T.StringType()),
    ("application_name", T.StringType()),
    ("backend_type", T.StringType()),
    ("leader_pid", T.IntegerType()),
    ("query_id", T.LongType()),
]

LOG_FIELD_NAMES: list[str] = [name for name, _ in LOG_FIELDS]
LOG_FIELD_TYPES: dict[str, T.DataType] = dict(LOG_FIELDS)

# Text fields whose blank values become null during cleaning.
TEXT_FIELDS: list[str] = [n for n, t in LOG_FIELDS if isinstance(t, T.StringType)]

# Numeric fields and their widths.
INT_FIELDS: list[str] = [n for n, t in LOG_FIELDS if isinstance(t, T.IntegerType)]
LONG_FIELDS: list[str] = [n for n, t in LOG_FIELDS if isinstance(t, T.LongType)]
TIME_FIELDS: list[str] = ["log_time_ist", "session_start_time_ist"]

# Fields every log record must carry, in schema order.
REQUIRED_LOG_FIELDS: list[str] = [
    "log_time_ist",
    "process_id",
    "session_id",
    "session_line_num",
    "session_start_time_ist",
    "transaction_id",
    "error_severity",
    "sql_state_code",
    "message",
    "location",
    "backend_type",
    "query_id",
]

# A log record is identified by its session and its line within the session.
KEY: list[str] = ["session_id", "session_line_num"]

# Raw records: where the record came from, then the 26 fields as text.
RAW_RECORD_SCHEMA = T.StructType(
    [T.StructField("log_file_path", T.StringType()), T.StructField("record_no", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in LOG_FIELD_NAMES]
)

# The 26 fields as text, in file order: the layout of one CSV line.
CSV_LINE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in LOG_FIELD_NAMES])

# Typed log rows as stored in the log history.
SERVER_LOG_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in LOG_FIELDS]
    + [
        T.StructField("duration_ms", T.LongType()),
        T.StructField("batch_time_ist", T.TimestampNTZType()),
        T.StructField("log_file_path", T.StringType()),
    ]
)

# Fields of one session-audit record, in payload order.
AUDIT_PAYLOAD_FIELDS: list[str] = [
    "statement_id",
    "substatement_id",
    "class",
    "command",
    "object_type",
    "object_name",
    "statement",
    "parameters",
    "row_count",
]

AUDIT_TEXT_FIELDS: list[str] = ["class", "command", "object_type", "object_name", "statement", "parameters"]

AUDIT_EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("log_time_ist", T.TimestampNTZType()),
    ("session_id", T.StringType()),
    ("session_line_num", T.LongType()),
    ("statement_id", T.IntegerType()),
    ("substatement_id", T.IntegerType()),
    ("class", T.StringType()),
    ("command", T.StringType()),
    ("object_type", T.StringType()),
    ("object_name", T.StringType()),
    ("statement", T.StringType()),
    ("parameters", T.StringType()),
    ("row_count", T.IntegerType()),
]
AUDIT_EVENT_NAMES: list[str] = [n for n, _ in AUDIT_EVENT_FIELDS]

AUDIT_LOG_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in AUDIT_EVENT_FIELDS]
    + [
        T.StructField("batch_time_ist", T.TimestampNTZType()),
        T.StructField("log_file_path", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("batch_time_ist", T.TimestampNTZType()),
        T.StructField("batch_type", T.StringType()),
        T.StructField("log_file_path", T.StringType()),
        T.StructField("log_file_date", T.DateType()),
        T.StructField("inserted_rows", T.IntegerType()),
        T.StructField("batch_status", T.StringType()),
    ]
)
LEDGER_COLUMNS: list[str] = LEDGER_SCHEMA.fieldNames()

# Columns of the audit trail view, in order.
AUDIT_TRAIL_COLUMNS: list[str] = [
    "session_id",
    "session_line_num",
    "session_start_time_ist",
    "log_time_ist",
    "error_severity",
    "user_name",
    "database_name",
    "statement_id",
    "substatement_id",
    "class",
    "command",
    "object_type",
    "object_name",
    "statement",
    "parameters",
    "row_count",
    "duration_ms",
    "error_message",
    "error_detail",
    "error_hint",
    "error_query",
    "error_query_pos",
    "application_name",
    "log_file_path",
    "batch_time_ist",
]

STATUS_COMPLETE = "COMPLETE"
STATUS_ONGOING = "ON-GOING"
