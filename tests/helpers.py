"""Builders of small raw-record tables for tests.

All users, addresses, sessions and statements here are made up for the tests.
"""

from __future__ import annotations

from auditlake import schemas

BASE = {
    "log_time_ist": "2025-03-10 10:00:00.000 IST",
    "user_name": "alice",
    "database_name": "appdb",
    "process_id": "1001",
    "connection_from": "10.0.0.1:5000",
    "session_id": "67ce9f57.3e9",
    "session_line_num": "1",
    "command_tag": "SELECT",
    "session_start_time_ist": "2025-03-10 09:00:00 IST",
    "virtual_transaction_id": "3/1",
    "transaction_id": "0",
    "error_severity": "LOG",
    "sql_state_code": "00000",
    "message": "connection authorized",
    "detail": None,
    "hint": None,
    "internal_query": None,
    "internal_query_pos": None,
    "context": None,
    "query": None,
    "query_pos": None,
    "location": "exec_simple_query, postgres.c:1278",
    "application_name": "psql",
    "backend_type": "client backend",
    "leader_pid": None,
    "query_id": "0",
}


def record(path: str, record_no: int, **fields) -> dict:
    row = {"log_file_path": path, "record_no": record_no, **BASE}
    row.update(fields)
    return row


def records_df(spark, rows: list[dict]):
    cols = schemas.RAW_RECORD_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.RAW_RECORD_SCHEMA)


def csv_line(values: list) -> str:
    """One csvlog line: null as an unquoted empty field, quotes only where needed, '' quoted."""
    out = []
    for v in values:
        if v is None:
            out.append("")
        elif v == "" or any(ch in v for ch in ',"\n\r') or v != v.strip():
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out) + "\n"
