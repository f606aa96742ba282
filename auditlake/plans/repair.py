"""Repair of an audit history from the messages that the log history keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.functions import audit as A
from auditlake.operators import audit as audit_ops
from auditlake.plans.history import AUDIT_TABLE, HistoryStore

ORIGIN = ["log_time_ist", "batch_time_ist", "log_file_path"]


def reparse_events(log: DataFrame, audit: DataFrame, mode: str = A.STANDARD) -> DataFrame:
    """The audit history as parsing the log history's messages anew gives it.

    One row per key of a message or a stored event, with ``change``: ``added`` if the event was not stored, ``changed``
    if a field differs from the stored one, ``same`` if none does, and ``kept`` if only the stored event is left.
    Stored events keep their time, run and file.
    """
    fields = schemas.AUDIT_PAYLOAD_FIELDS
    events = audit_ops.audit_events(log.select(*schemas.KEY, *ORIGIN, "message"), mode).where(~F.col("bad"))

    def one_per_key(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.dropDuplicates(schemas.KEY)
        return rows.select(*schemas.KEY, F.struct(*ORIGIN).alias(f"{name}_origin"), F.struct(*fields).alias(name))

    parsed, stored = one_per_key(events, "parsed"), one_per_key(audit, "stored")
    same_key = [parsed[k].eqNullSafe(stored[k]) for k in schemas.KEY]
    change = (
        F.when(F.col("parsed").isNull(), "kept")
        .when(F.col("stored").isNull(), "added")
        .when(F.col("parsed").eqNullSafe(F.col("stored")), "same")
        .otherwise("changed")
    )
    both = parsed.join(stored, same_key, "full_outer").select(
        *[F.coalesce(parsed[k], stored[k]).alias(k) for k in schemas.KEY],
        F.coalesce("stored_origin", "parsed_origin").alias("origin"),
        F.coalesce("parsed", "stored").alias("event"),
        change.alias("change"),
    )
    return both.select(*schemas.KEY, "origin.*", "event.*", "change")


def repair_audit_history(store: HistoryStore, mode: str = A.STANDARD) -> DataFrame:
    """Replace the store's audit history by :func:`reparse_events` and return those rows. A second repair changes nothing."""
    store.begin_run()
    repaired = store.stage("repaired_audit", reparse_events(store.log(), store.audit(), mode))
    store.replace(AUDIT_TABLE, repaired)
    return repaired
