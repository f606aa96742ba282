"""Data-quality checks on raw records and histories.

Parquet enforces no constraints, so each rule of the log schema is an
operator that returns the violating rows: missing required fields, values
that do not cast, keys repeated within a file, unparsable audit payloads and
audit rows without a parent log row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.functions import audit as A
from auditlake.functions import columns as C

FILE_KEY = ["log_file_path", "session_id", "session_line_num"]


def _names_where(conditions: list[tuple[str, object]]):
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in conditions]))


def _missing(database: str) -> list[tuple[str, object]]:
    kept = C.in_target_database(database)
    return [(f, F.col(f).isNull() | (C.is_blank(f) & kept)) for f in schemas.REQUIRED_LOG_FIELDS]


def missing_required(database: str = C.DEFAULT_DATABASE):
    """Array of required fields that are null, or blank in a record kept by the database filter."""
    return _names_where(_missing(database))


def bad_fields():
    """Array of fields whose non-null text does not cast to the log type, in schema order."""
    checked = [n for n in schemas.LOG_FIELD_NAMES if n not in schemas.TEXT_FIELDS]
    return F.array_compact(F.array(*[F.when(C.cast_failed(n), F.lit(n)) for n in checked]))


def audit_payload_bad(mode: str = A.STANDARD, message="message"):
    """True for a session-audit message whose payload does not parse.

    In ``compat`` mode an event left without object type or name also fails,
    as those columns were required by the legacy tables.
    """
    if mode == A.STANDARD:
        return A.is_session_audit(message) & A.unreadable_payload(A.session_payload(message))
    parsed = A.parse_payload(A.session_payload(message), mode)
    obj_type = A.implied_object_type(parsed["command"], parsed["object_type"])
    obj_name = A.recovered_object_name(parsed["command"], parsed["object_name"], parsed["statement"], mode)
    return A.is_session_audit(message) & rejected_event(parsed["bad"], obj_type, obj_name, mode)


def rejected_event(bad, object_type, object_name, mode: str = A.STANDARD):
    """True for a parsed event that stops a load: unreadable or, in ``compat`` mode, without object type or name."""
    return bad | object_type.isNull() | object_name.isNull() if mode == A.COMPAT else bad


def null_violations(records: DataFrame, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Records missing a required field (null anywhere, or blank in a kept record)."""
    out = records.select("log_file_path", "record_no", missing_required(database).alias("missing"))
    return out.filter(F.size("missing") > 0)


def duplicate_keys(records: DataFrame) -> DataFrame:
    """Keys occurring in more than one record of the same file, all databases, compared as text."""
    counted = records.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("occurrences") > 1)


def malformed_records(records: DataFrame, mode: str = A.STANDARD) -> DataFrame:
    """Records with values that do not cast, or a session-audit payload that does not parse."""
    fields = F.concat(bad_fields(), F.when(audit_payload_bad(mode), F.array(F.lit("audit_payload"))).otherwise(F.array()))
    out = records.select("log_file_path", "record_no", fields.alias("bad_fields"))
    return out.filter(F.size("bad_fields") > 0)


def problem_flags(database: str = C.DEFAULT_DATABASE, mode: str = A.STANDARD) -> dict:
    """Flags of a raw record: a required field is missing, a value does not cast, or the audit payload does not parse.

    The audit check applies to records kept by the database filter.
    """
    kept = C.in_target_database(database)
    checked = [n for n in schemas.LOG_FIELD_NAMES if n not in schemas.TEXT_FIELDS]
    return {
        # Spark splits the code of a projection that holds such a function. In one piece it is too long for the JVM to compile.
        "null": F.exists(F.array(*[missing for _, missing in _missing(database)]), lambda missing: missing),
        "cast": reduce(or_, [C.cast_failed(n) for n in checked]),
        "audit": F.coalesce(kept & audit_payload_bad(mode, C.blank_to_null("message")), F.lit(False)),
    }


def with_duplicates(flags: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add to flagged records whether their key is one of the ``repeated`` ones of their file; null keys are compared too."""
    repeated = repeated.select(*FILE_KEY, F.lit(True).alias("duplicate"))
    joined = flags.join(repeated, [flags[c].eqNullSafe(repeated[c]) for c in FILE_KEY], "left")
    return joined.select(
        flags["log_file_path"],
        flags["record_no"],
        "null",
        "cast",
        F.coalesce(repeated["duplicate"], F.lit(False)).alias("duplicate"),
        "audit",
    )


def record_problems(records: DataFrame, database: str = C.DEFAULT_DATABASE, mode: str = A.STANDARD) -> DataFrame:
    """Per raw record, flags for each reason a load would reject it.

    Columns: ``log_file_path``, ``record_no``, ``null``, ``cast``, ``duplicate``,
    ``audit``. The duplicate check groups keys per file (partial aggregation absorbs a
    hot key) and joins the repeated keys back null-safely.
    """
    flags = records.select(*FILE_KEY, "record_no", *[c.alias(n) for n, c in problem_flags(database, mode).items()])
    return with_duplicates(flags, duplicate_keys(records))


def reasons(problems: DataFrame) -> DataFrame:
    """Bad records with ``reason``: null, cast, duplicate, audit joined by ',' in that order."""
    reason = F.concat_ws(
        ",",
        F.when(F.col("null"), F.lit("null")),
        F.when(F.col("cast"), F.lit("cast")),
        F.when(F.col("duplicate"), F.lit("duplicate")),
        F.when(F.col("audit"), F.lit("audit")),
    )
    bad = problems.filter(F.col("null") | F.col("cast") | F.col("duplicate") | F.col("audit"))
    return bad.select("log_file_path", "record_no", reason.alias("reason"))


def problems_per_file(problems: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, its bad records by reason and in all, and whether it is the first file in load order to have any.

    ``files`` has ``log_file_path`` and ``log_file_date``; files without bad records get zeros. The window runs over
    the files, one row each.
    """
    kinds = ["null", "cast", "duplicate", "audit"]
    bad = F.greatest(*kinds)
    counts = [F.count_if(F.col(k)).alias(f"{k}_records") for k in kinds] + [F.count_if(bad).alias("bad_records")]
    names = [f"{k}_records" for k in [*kinds, "bad"]]
    listed = files.select("log_file_path", "log_file_date")
    per_file = listed.join(problems.groupBy("log_file_path").agg(*counts), "log_file_path", "left").fillna(0, names)
    place = F.struct("log_file_date", "log_file_path")
    first_bad = F.min(F.when(F.col("bad_records") > 0, place)).over(Window.partitionBy())
    return per_file.select("log_file_path", "log_file_date", *names, F.coalesce(place == first_bad, F.lit(False)).alias("blocked"))


def orphan_audit_rows(audit_history: DataFrame, log_history: DataFrame) -> DataFrame:
    """Audit rows whose key has no row in the log history."""
    return audit_history.join(log_history.select(*schemas.KEY), schemas.KEY, "left_anti")


def conflicting_replays(records: DataFrame) -> DataFrame:
    """Keys held by several records whose 26 fields differ (nulls equal), with version and file counts.

    Contents are compared by a digest of all fields, nulls included, so whole records are never shuffled.
    """
    fields = F.struct(*[F.col(c) for c in schemas.LOG_FIELD_NAMES])
    content = F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256)
    versions = records.select("session_id", "session_line_num", "log_file_path", content.alias("content"))
    per_key = versions.groupBy("session_id", "session_line_num").agg(
        F.count_distinct("content").alias("versions"),
        F.count_distinct("log_file_path").alias("files"),
    )
    return per_key.filter(F.col("versions") > 1)
