"""Audit reports over the log and audit histories.

The *trail* is the log history left-joined to the audit history on the record
key: one row per log row, with its audit event if any. Reports on audit
events join the (filtered) audit side to the log side for who and when; the
filters run before the join so only matching events are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.functions import columns as C

AUDIT_FIELDS = [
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

ERROR_LEVELS = ("ERROR", "FATAL", "PANIC")
PROBLEM_LEVELS = ("WARNING", "ERROR", "FATAL", "PANIC")


def hour_of(ts: str | Column) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, computed on the wall clock."""
    t = C.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def _audit_side(audit: DataFrame) -> DataFrame:
    return audit.select(*schemas.KEY, *AUDIT_FIELDS)


def audit_trail(log: DataFrame, audit: DataFrame, error_levels: tuple[str, ...] = ("ERROR",)) -> DataFrame:
    """Every log row with its audit event (null fields without one) and error fields.

    ``error_message`` is the message only for ERROR rows (``error_levels``);
    detail, hint, query and position are shown for every row.
    """
    # Messages are chosen before the join, so that only those of errors are shuffled.
    log = log.withColumn("error_message", C.error_message("message", "error_severity", error_levels)).drop("message")
    joined = log.join(_audit_side(audit), schemas.KEY, "left")
    return joined.select(
        "session_id",
        "session_line_num",
        "session_start_time_ist",
        "log_time_ist",
        "error_severity",
        "user_name",
        "database_name",
        *AUDIT_FIELDS,
        "duration_ms",
        "error_message",
        F.col("detail").alias("error_detail"),
        F.col("hint").alias("error_hint"),
        F.col("query").alias("error_query"),
        F.col("query_pos").alias("error_query_pos"),
        "application_name",
        "log_file_path",
        "batch_time_ist",
    )


def audit_events_with_log(audit: DataFrame, log: DataFrame, log_columns: list[str]) -> DataFrame:
    """Audit events that have a log row, with the requested log-side columns.

    Log time comes from the log side, as in the trail.
    """
    events = audit.select(*schemas.KEY, *AUDIT_FIELDS)
    return events.join(log.select(*schemas.KEY, *log_columns), schemas.KEY, "inner")


def error_events(log: DataFrame) -> DataFrame:
    """Log rows with severity ERROR, FATAL or PANIC, with error fields as the trail shows them."""
    rows = log.filter(C.is_error("error_severity", ERROR_LEVELS))
    return rows.select(
        "session_id",
        "session_line_num",
        "error_severity",
        "sql_state_code",
        C.error_message().alias("error_message"),
        F.col("detail").alias("error_detail"),
        F.col("hint").alias("error_hint"),
        F.col("query").alias("error_query"),
        F.col("query_pos").alias("error_query_pos"),
    )


def error_summary(log: DataFrame) -> DataFrame:
    """Problems per day, severity, SQL state and user: counts, sessions and an example message."""
    rows = log.filter(C.is_error("error_severity", PROBLEM_LEVELS))
    return rows.groupBy(
        F.to_date("log_time_ist").alias("day"),
        F.upper(F.trim("error_severity")).alias("severity"),
        "sql_state_code",
        "user_name",
    ).agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("message").alias("example_message"),
    )


def failed_logins(log: DataFrame) -> DataFrame:
    """Failed password logins (SQL state 28P01, FATAL) per day, user and client address."""
    rows = log.filter((F.col("sql_state_code") == "28P01") & C.is_error("error_severity", ("FATAL",)))
    client = F.regexp_replace("connection_from", r":[^:]*$", "")
    return rows.groupBy(F.to_date("log_time_ist").alias("day"), "user_name", client.alias("client")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("log_time_ist").alias("first_at"),
        F.max("log_time_ist").alias("last_at"),
    )


def _writes(audit: DataFrame) -> DataFrame:
    return audit.filter((F.col("class") == "WRITE") & F.col("object_name").isNotNull())


def table_write_volume(audit: DataFrame) -> DataFrame:
    """Rows written per object, day and write command."""
    return _writes(audit).groupBy("object_name", F.to_date("log_time_ist").alias("day"), "command").agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum("row_count").cast("bigint").alias("rows_affected"),
    )


def top_written_objects(audit: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` objects with most rows written; ties broken by name.

    Per-object totals are aggregated first; the top ``n`` is a bounded
    take-ordered, and the rank window runs over those ``n`` rows only.
    """
    totals = _writes(audit).groupBy("object_name").agg(
        F.sum("row_count").cast("bigint").alias("rows_affected"),
        F.count(F.lit(1)).alias("statements"),
    )
    order = [F.col("rows_affected").desc_nulls_last(), F.col("object_name").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "object_name",
        "rows_affected",
        "statements",
    )


def _first_line(cols: list[str]) -> Column:
    """The values of ``cols`` on the session's row with the smallest line number."""
    return F.min(F.struct(F.col("session_line_num"), *[F.col(c) for c in cols]))


def session_summary(log: DataFrame, audit: DataFrame) -> DataFrame:
    """One line per session: who, from where, how long and what it did."""
    trail = log.select(
        *schemas.KEY,
        "user_name",
        "database_name",
        "application_name",
        "session_start_time_ist",
        "log_time_ist",
        "error_severity",
    ).join(audit.select(*schemas.KEY, "row_count", F.lit(1).alias("_audited")), schemas.KEY, "left")
    agg = trail.groupBy("session_id").agg(
        _first_line(["user_name", "database_name", "application_name", "session_start_time_ist"]).alias("_first"),
        F.min("log_time_ist").alias("first_at"),
        F.max("log_time_ist").alias("last_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count("_audited").alias("audit_events"),
        F.count(F.when(C.is_error("error_severity", ("ERROR", "FATAL")), 1)).alias("errors"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows_affected"),
    )
    return agg.select(
        "session_id",
        F.col("_first.user_name").alias("user_name"),
        F.col("_first.database_name").alias("database_name"),
        F.col("_first.application_name").alias("application_name"),
        F.col("_first.session_start_time_ist").alias("session_start"),
        "first_at",
        "last_at",
        "lines",
        "audit_events",
        "errors",
        "rows_affected",
    )


def long_running_sessions(log: DataFrame, threshold_ms: int = 86_400_000) -> DataFrame:
    """Sessions whose largest age in the history is above ``threshold_ms``."""
    agg = log.groupBy("session_id").agg(
        F.max("duration_ms").alias("max_age_ms"),
        _first_line(["user_name"]).alias("_first"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.filter(F.col("max_age_ms") > threshold_ms).select(
        "session_id", F.col("_first.user_name").alias("user_name"), "max_age_ms", "lines"
    )


def bulk_data_changes(log: DataFrame, audit: DataFrame, threshold: int = 1000) -> DataFrame:
    """Truncations, and deletes or updates touching at least ``threshold`` rows."""
    big = (F.col("command") == "TRUNCATE TABLE") | (
        F.col("command").isin("DELETE", "UPDATE") & (F.col("row_count") >= threshold)
    )
    events = audit_events_with_log(audit.filter(big), log, ["log_time_ist", "user_name"])
    return events.select(
        "session_id", "session_line_num", "log_time_ist", "user_name", "command", "object_name", "row_count", "statement"
    )


def is_business_hours(ts: str | Column, start_hour: int = 9, end_hour: int = 19) -> Column:
    """Monday to Friday, from ``start_hour``:00 inclusive to ``end_hour``:00 exclusive, wall clock."""
    t = C.col(ts)
    weekday = F.dayofweek(t).between(2, 6)
    return weekday & (F.hour(t) >= start_hour) & (F.hour(t) < end_hour)


def out_of_hours_changes(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Write, DDL and role events outside business hours."""
    events = audit_events_with_log(audit.filter(F.col("class").isin("WRITE", "DDL", "ROLE")), log, ["log_time_ist", "user_name"])
    off = events.filter(~is_business_hours("log_time_ist"))
    return off.select(
        "session_id",
        "session_line_num",
        "log_time_ist",
        F.date_format("log_time_ist", "EEEE").alias("weekday"),
        "user_name",
        "class",
        "command",
        "object_name",
    )


def multi_relation_statements(audit: DataFrame) -> DataFrame:
    """Statements that produced audit events on several relations."""
    agg = audit.groupBy("session_id", "statement_id", "substatement_id").agg(
        F.count(F.lit(1)).alias("relations"),
        F.array_sort(F.collect_set("object_name")).alias("objects"),
        F.min("session_line_num").alias("first_line"),
    )
    return agg.filter(F.col("relations") >= 2)


def csv_values(text: str | Column) -> Column:
    """Split a CSV record into its values, unquoting and unescaping quoted ones, no trimming.

    Between quotes, every other stretch of text lies outside of a quoted value. Only commas there separate
    values; they become NUL characters, which PostgreSQL text cannot hold, and the text is split at those.
    """
    stretches = F.transform(
        F.split(C.col(text), '"'), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit("\0"))).otherwise(part)
    )
    parts = F.split(F.array_join(stretches, '"'), "\0")

    def unquote(v: Column) -> Column:
        quoted = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
        inner = F.regexp_replace(F.substring(v, 2, 1 << 30), r'"$', "")
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(v)

    return F.transform(parts, unquote)


def statement_parameters(audit: DataFrame) -> DataFrame:
    """Bind parameter values of audited statements, one row per value with its position."""
    rows = audit.filter(F.col("parameters").isNotNull() & (F.col("parameters") != "<not logged>"))
    exploded = rows.select(*schemas.KEY, F.posexplode(csv_values("parameters")).alias("pos", "value"))
    return exploded.select(*schemas.KEY, (F.col("pos") + 1).cast("int").alias("position"), "value")


def session_age(log: DataFrame) -> DataFrame:
    """Per log row, its session's age in milliseconds and whole days."""
    age = C.millis_between("session_start_time_ist", "log_time_ist")
    return log.select(
        *schemas.KEY,
        age.alias("age_ms"),
        F.floor(age / F.lit(86_400_000)).cast("int").alias("age_days"),
    )


def object_change_history(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Who changed which object (WRITE and DDL events with an object), when and with what statement."""
    changes = audit.filter(F.col("class").isin("WRITE", "DDL") & F.col("object_name").isNotNull())
    events = audit_events_with_log(changes, log, ["log_time_ist", "user_name", "application_name"])
    return events.select(
        "session_id",
        "session_line_num",
        "log_time_ist",
        "user_name",
        "application_name",
        "class",
        "command",
        "object_type",
        "object_name",
        "statement",
        "row_count",
    )


def user_daily_activity(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Per user, day and audit class: events, rows written and distinct objects."""
    events = audit_events_with_log(audit, log, ["log_time_ist", "user_name"])
    return events.groupBy("user_name", F.to_date("log_time_ist").alias("day"), "class").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("row_count").cast("bigint").alias("rows_affected"),
        F.count_distinct("object_name").alias("objects"),
    )


def global_sequence(df: DataFrame, bucket: Column, order: list[Column], name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... in a total order without moving all rows to one task.

    ``bucket`` is a coarse value of each row that rises with ``order``, such as its hour. Rows are numbered
    within their bucket, after the rows of all earlier buckets; only one count per bucket is added up in one task.
    """
    df = df.withColumn("_bucket", bucket)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(F.col("_bucket").alias("_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = df.withColumn("_within", within).join(offsets, F.col("_bucket").eqNullSafe(F.col("_of")))
    seq = (F.col("_offset") + F.col("_within")).cast("bigint")
    return numbered.withColumn(name, seq).drop("_bucket", "_of", "_offset", "_within")


def ddl_change_log(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Every DDL event in time order, numbered for change review."""
    events = audit_events_with_log(audit.filter(F.col("class") == "DDL"), log, ["log_time_ist", "user_name"])
    order = [F.col("log_time_ist"), F.col("session_id"), F.col("session_line_num")]
    numbered = global_sequence(events, hour_of("log_time_ist"), order)
    return numbered.select("seq", "log_time_ist", "user_name", "command", "object_type", "object_name", "statement")


def role_change_log(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Role and privilege events (class ROLE) with the acting user and database."""
    events = audit_events_with_log(audit.filter(F.col("class") == "ROLE"), log, ["log_time_ist", "user_name", "database_name"])
    return events.select("session_id", "session_line_num", "log_time_ist", "user_name", "database_name", "command", "statement")


def function_calls(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Audited function executions per function and user."""
    events = audit_events_with_log(audit.filter(F.col("class") == "FUNCTION"), log, ["log_time_ist", "user_name"])
    return events.groupBy("object_name", "user_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("log_time_ist").alias("first_at"),
        F.max("log_time_ist").alias("last_at"),
    )


def object_lifecycle(audit: DataFrame) -> DataFrame:
    """Per object, the latest create, alter and drop times and the number of DDL events."""
    ddl = audit.filter((F.col("class") == "DDL") & F.col("object_name").isNotNull())

    def latest(prefix: str) -> Column:
        return F.max(F.when(F.col("command").startswith(prefix), F.col("log_time_ist")))

    return ddl.groupBy("object_name").agg(
        latest("CREATE").alias("created_at"),
        latest("ALTER").alias("altered_at"),
        latest("DROP").alias("dropped_at"),
        F.count(F.lit(1)).alias("ddl_events"),
    )


def hourly_audit_counts(audit: DataFrame) -> DataFrame:
    """Audit events and rows affected per hour and class."""
    return audit.groupBy(hour_of("log_time_ist").alias("hour"), "class").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("row_count").cast("bigint").alias("rows_affected"),
    )


def approx_distinct_objects_per_user(log: DataFrame, audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct objects per user and day (HyperLogLog++ sketches, merged map-side)."""
    named = audit.filter(F.col("object_name").isNotNull())
    events = audit_events_with_log(named, log, ["log_time_ist", "user_name"])
    return events.groupBy("user_name", F.to_date("log_time_ist").alias("day")).agg(
        F.approx_count_distinct("object_name", rsd).alias("objects")
    )


def session_age_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of session age per user (mergeable sketches)."""
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    agg = log.groupBy("user_name").agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
    return agg.select(
        "user_name",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
        "rows",
    )


def application_activity(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Per client application: sessions, users, audit events and errors."""
    trail = log.select(*schemas.KEY, "application_name", "user_name", "error_severity").join(
        audit.select(*schemas.KEY, F.lit(1).alias("_audited")), schemas.KEY, "left"
    )
    return trail.groupBy("application_name").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_name").alias("users"),
        F.count("_audited").alias("audit_events"),
        F.count(F.when(C.is_error(), 1)).alias("errors"),
    )


def user_activity_anomalies(log: DataFrame, audit: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each user's day against that user's other days.

    Per (user, day): log lines, audit events, writes, DDL and role events,
    rows written, distinct objects, errors and out-of-hours events. Each
    measure gets a z-score against the mean and standard deviation of the
    same user's *other* days (leave-one-out, so a spike does not mask
    itself); ``score`` is the largest z-score and ``anomalous`` flags days
    above ``threshold``. The per-user window runs over daily aggregates, one
    row per user and day.
    """
    trail = log.select(*schemas.KEY, "user_name", "log_time_ist", "error_severity").join(
        audit.select(*schemas.KEY, "class", "object_name", "row_count"), schemas.KEY, "left"
    )
    daily = trail.groupBy("user_name", F.to_date("log_time_ist").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("class").alias("audit_events"),
        F.count(F.when(F.col("class") == "WRITE", 1)).alias("writes"),
        F.count(F.when(F.col("class").isin("DDL", "ROLE"), 1)).alias("schema_or_role_changes"),
        F.coalesce(F.sum(F.when(F.col("class") == "WRITE", F.col("row_count"))), F.lit(0)).cast("bigint").alias("rows_written"),
        F.count_distinct("object_name").alias("objects"),
        F.count(F.when(C.is_error("error_severity", ERROR_LEVELS), 1)).alias("errors"),
        F.count(F.when(F.col("class").isNotNull() & ~is_business_hours("log_time_ist"), 1)).alias("out_of_hours"),
    )
    measures = ["lines", "audit_events", "writes", "schema_or_role_changes", "rows_written", "objects", "errors", "out_of_hours"]
    per_user = Window.partitionBy("user_name")
    days = F.count(F.lit(1)).over(per_user)
    scored = daily.withColumn("days", days)
    zs = []
    for m in measures:
        x = F.col(m).cast("double")
        s1 = F.sum(x).over(per_user) - x
        s2 = F.sum(x * x).over(per_user) - x * x
        k = F.col("days") - 1
        mean = s1 / k
        var = F.greatest(s2 / k - mean * mean, F.lit(0.0))
        sd = F.sqrt(var)
        z = F.when(k >= 2, (x - mean) / F.greatest(sd, F.lit(1.0)))
        scored = scored.withColumn(f"z_{m}", z)
        zs.append(F.col(f"z_{m}"))
    score = F.greatest(*zs)
    return scored.select(
        "user_name",
        "day",
        *measures,
        F.col("days").alias("days_observed"),
        score.alias("score"),
        F.coalesce(score > threshold, F.lit(False)).alias("anomalous"),
    )
