"""Operators that turn session-audit log messages into typed audit events.

The per-record parse is a set of column expressions, so it runs on every
partition in parallel with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.functions import audit as A
from auditlake.functions import columns as C


def session_audit_payloads(clean: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows whose message starts with ``AUDIT: SESSION,``, with ``payload`` the message after that prefix.

    Object-audit messages stay plain log rows. ``keep`` lists the other columns to carry.
    """
    keep = keep if keep is not None else [c for c in clean.columns if c != "message"]
    return clean.filter(A.is_session_audit("message")).select(*keep, A.session_payload("message").alias("payload"))


def parse_audit_events(payloads: DataFrame, mode: str = A.STANDARD, keep: list[str] | None = None) -> DataFrame:
    """Parse ``payload`` into the nine audit fields and a ``bad`` flag, keeping the ``keep`` columns."""
    keep = keep if keep is not None else [c for c in payloads.columns if c != "payload"]
    if mode == A.STANDARD:
        # Generated columns are not merged into later filters, so each payload is read as CSV once.
        fields = {f: f"_{f}" for f in [*schemas.AUDIT_PAYLOAD_FIELDS, A.CORRUPT_PAYLOAD]}
        record = F.inline(F.array(A.payload_record(F.col("payload")))).alias(*fields.values())
        raw = payloads.select(*keep, F.col("payload").isNull().alias("_missing"), record)
        audit = A.typed_record({f: F.col(c) for f, c in fields.items()}, F.col("_missing"))
        parsed = raw.select(*keep, audit.alias("_audit"))
    else:
        parsed = payloads.select(*keep, A.parse_payload("payload", mode).alias("_audit"))
    return parsed.select(*keep, *[F.col(f"_audit.{f}").alias(f) for f in schemas.AUDIT_PAYLOAD_FIELDS + ["bad"]])


def recover_object_names(events: DataFrame, mode: str = A.STANDARD) -> DataFrame:
    """Fill a missing object type from the command and a missing object name from the statement.

    Existing values are never changed and the row count is unchanged.
    """
    return events.withColumns(
        {
            "object_type": A.implied_object_type("command", "object_type"),
            "object_name": A.recovered_object_name("command", "object_name", "statement", mode),
        }
    )


def audit_events(clean: DataFrame, mode: str = A.STANDARD) -> DataFrame:
    """Typed audit events of cleaned, typed log rows: parse, then recover object names.

    Keeps ``bad`` so that callers can reject or report unparsable payloads.
    """
    base = [c for c in clean.columns if c not in ("message",)]
    payloads = session_audit_payloads(clean, keep=base)
    return recover_object_names(parse_audit_events(payloads, mode), mode)


def audit_log_rows(events: DataFrame) -> DataFrame:
    """The twelve audit-event columns of parsed, valid events."""
    return events.filter(~F.col("bad")).select(*schemas.AUDIT_EVENT_NAMES)


def error_fields(log: DataFrame, levels: tuple[str, ...] = ("ERROR",)) -> dict:
    """Error columns as the audit trail shows them, for a frame of log rows."""
    return {
        "error_message": C.error_message("message", "error_severity", levels),
        "error_detail": F.col("detail"),
        "error_hint": F.col("hint"),
        "error_query": F.col("query"),
        "error_query_pos": F.col("query_pos"),
    }
