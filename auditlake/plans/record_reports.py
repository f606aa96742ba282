"""Jobs over the raw log records of a tables folder: cleaning, parsing and checks.

Each function takes ``(spark, tables_dir)`` (and optional parameters) and
returns a DataFrame over the whole ``pg_log_record`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.functions import audit as A
from auditlake.functions import columns as C
from auditlake.operators import audit as audit_ops
from auditlake.operators import quality
from auditlake.operators import records as record_ops
from auditlake.sources import catalog


def _records(spark: SparkSession, root: str) -> DataFrame:
    return catalog.records(spark, root)


FILTER_TARGET_DATABASE_SQL = """
SELECT log_file_path, record_no, database_name
FROM pg_log_record
WHERE database_name IS NULL OR lower(trim(database_name)) = 'appdb'
"""


def filter_target_database(spark: SparkSession, tables_dir: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Keep only the target database's log rows, plus rows with no database."""
    kept = record_ops.filter_database(_records(spark, tables_dir), database)
    return kept.select("log_file_path", "record_no", "database_name")


def _blank_sql(c: str) -> str:
    return f"CASE WHEN trim({c}, ' ') = '' THEN NULL ELSE {c} END AS {c}"


CLEAN_SERVER_LOG_SQL = f"""
SELECT log_file_path, record_no, {_blank_sql('user_name')}, {_blank_sql('database_name')},
       {_blank_sql('message')}, {_blank_sql('hint')}, {_blank_sql('application_name')}
FROM pg_log_record
WHERE database_name IS NULL OR lower(trim(database_name)) = 'appdb'
"""


def clean_server_log(spark: SparkSession, tables_dir: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Blank-to-null cleaning of the text fields of the target database's rows."""
    clean = record_ops.clean_records(_records(spark, tables_dir), database)
    return clean.select("log_file_path", "record_no", "user_name", "database_name", "message", "hint", "application_name")


def _clean(spark: SparkSession, root: str, database: str) -> DataFrame:
    return record_ops.clean_records(_records(spark, root), database)


SESSION_AUDIT_PAYLOADS_SQL = """
SELECT log_file_path, record_no, CASE WHEN trim(session_id, ' ') = '' THEN NULL ELSE session_id END AS session_id,
       TRY_CAST(trim(session_line_num) AS BIGINT) AS session_line_num, substr(message, 16) AS payload
FROM pg_log_record
WHERE (database_name IS NULL OR lower(trim(database_name)) = 'appdb')
  AND starts_with(message, 'AUDIT: SESSION,')
"""


def session_audit_payloads(spark: SparkSession, tables_dir: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Session-audit messages of clean rows with their prefix stripped."""
    clean = _clean(spark, tables_dir, database)
    payloads = audit_ops.session_audit_payloads(clean, keep=["log_file_path", "record_no", "session_id", "session_line_num"])
    return payloads.withColumn("session_line_num", C.typed_field("session_line_num"))


def _parsed(spark: SparkSession, root: str, database: str, mode: str) -> DataFrame:
    clean = _clean(spark, root, database)
    payloads = audit_ops.session_audit_payloads(clean, keep=["log_file_path", "record_no"])
    return audit_ops.parse_audit_events(payloads, mode)


def parse_audit_events(spark: SparkSession, tables_dir: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Session-audit payloads parsed with CSV rules into typed fields, with a ``bad`` flag."""
    return _parsed(spark, tables_dir, database, A.STANDARD)


def parse_audit_events_compat(spark: SparkSession, tables_dir: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Session-audit payloads parsed as the legacy loader did, quirks included."""
    return _parsed(spark, tables_dir, database, A.COMPAT)


def recover_object_names(spark: SparkSession, tables_dir: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Parsed events with missing object types and names filled from command and statement."""
    events = _parsed(spark, tables_dir, database, A.STANDARD).filter(~F.col("bad"))
    recovered = audit_ops.recover_object_names(events, A.STANDARD)
    return recovered.select("log_file_path", "record_no", "command", "object_type", "object_name")


def _first_seen_clean(records: DataFrame, database: str, keep: list[str]) -> DataFrame:
    """Clean, fully typed rows, one per key, from the earliest file, with the ``keep`` columns.

    Validation reads every field; only the kept columns travel through the shuffle.
    """
    clean = record_ops.clean_records(records, database)
    typed = record_ops.with_typed_fields(clean, flag="_corrupt")
    valid = record_ops.required_present(typed).filter(~F.col("_corrupt"))
    narrow = record_ops.with_file_order(valid).select(*schemas.KEY, "file_date", "log_file_path", "record_no", *keep)
    return record_ops.first_seen(narrow)


def audit_trail_from_records(spark: SparkSession, tables_dir: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """The audit trail built from raw records without history: clean rows with parsed session-audit fields."""
    rows = _first_seen_clean(_records(spark, tables_dir), database, ["log_time_ist", "user_name", "message", "error_severity"])
    payloads = rows.withColumn("payload", F.when(A.is_session_audit("message"), A.session_payload("message")))
    events = audit_ops.recover_object_names(audit_ops.parse_audit_events(payloads))
    return events.select(
        "session_id",
        "session_line_num",
        "log_time_ist",
        "user_name",
        *schemas.AUDIT_PAYLOAD_FIELDS,
        C.error_message().alias("error_message"),
        "log_file_path",
    )


def first_seen_records(spark: SparkSession, tables_dir: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Records repeated across files collapsed to the copy from the earliest file, with the copy count."""
    clean = _clean(spark, tables_dir, database)
    numbered = clean.select(
        "session_id",
        C.typed_field("session_line_num").alias("session_line_num"),
        "log_file_path",
        "record_no",
    ).filter(F.col("session_line_num").isNotNull())
    winners = record_ops.first_seen(record_ops.with_file_order(numbered), count_as="copies")
    return winners.select("session_id", "session_line_num", "log_file_path", "record_no", "copies")


def null_violations(spark: SparkSession, tables_dir: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Records missing a required log field, before or after blank cleaning."""
    return quality.null_violations(_records(spark, tables_dir), database)


DUPLICATE_KEYS_SQL = """
SELECT log_file_path, session_id, session_line_num, count(*) AS occurrences
FROM pg_log_record
GROUP BY 1, 2, 3
HAVING count(*) > 1
"""


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys that occur more than once within one file, before any filtering."""
    return quality.duplicate_keys(_records(spark, tables_dir))


def malformed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose values do not cast to the log schema's types, or whose audit payload does not parse."""
    return quality.malformed_records(_records(spark, tables_dir))


CONFLICTING_REPLAYS_SQL = """
SELECT session_id, session_line_num, count(DISTINCT content) AS versions, count(DISTINCT log_file_path) AS files
FROM (SELECT session_id, session_line_num, log_file_path,
             row(log_time_ist, user_name, database_name, process_id, connection_from, session_id, session_line_num,
                 command_tag, session_start_time_ist, virtual_transaction_id, transaction_id, error_severity,
                 sql_state_code, message, detail, hint, internal_query, internal_query_pos, context, query,
                 query_pos, location, application_name, backend_type, leader_pid, query_id) AS content
      FROM pg_log_record)
GROUP BY 1, 2
HAVING count(DISTINCT content) > 1
"""


def conflicting_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that occur in several records whose content differs."""
    return quality.conflicting_replays(_records(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose log time falls on another day than their file name's date."""
    recs = _records(spark, tables_dir).filter(C.is_csv_log_name(C.file_name("log_file_path")))
    dated = recs.select(
        "log_file_path",
        "record_no",
        C.parse_ist("log_time_ist").alias("t"),
        C.file_date("log_file_path").alias("file_date"),
    ).filter(F.col("t").isNotNull() & F.col("file_date").isNotNull())
    late = dated.filter(F.to_date("t") != F.col("file_date"))
    midnight = F.col("file_date").cast("timestamp_ntz")
    return late.select(
        "log_file_path",
        "record_no",
        F.to_date("t").alias("log_date"),
        "file_date",
        C.millis_between(midnight, F.col("t")).alias("lag_ms"),
    )
