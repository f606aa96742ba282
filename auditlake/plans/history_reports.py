"""Reports over the log and audit histories stored under a tables folder.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Next to
each sits the same report in SQL over tables registered under their names,
used to cross-check the DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.operators import privileges, quality
from auditlake.operators import reports as R
from auditlake.sources import catalog


def _log(spark: SparkSession, root: str) -> DataFrame:
    return catalog.log_history(spark, root)


def _audit(spark: SparkSession, root: str) -> DataFrame:
    return catalog.audit_history(spark, root)


AUDIT_TRAIL_SQL = """
SELECT l.session_id, l.session_line_num, l.session_start_time_ist, l.log_time_ist, l.error_severity,
       l.user_name, l.database_name, a.statement_id, a.substatement_id, a.class, a.command,
       a.object_type, a.object_name, a.statement, a.parameters, a.row_count, l.duration_ms,
       CASE WHEN upper(trim(l.error_severity)) = 'ERROR' THEN l.message END AS error_message,
       l.detail AS error_detail, l.hint AS error_hint, l.query AS error_query,
       l.query_pos AS error_query_pos, l.application_name, l.log_file_path, l.batch_time_ist
FROM landed_log l LEFT JOIN landed_audit a
  ON l.session_id = a.session_id AND l.session_line_num = a.session_line_num
"""


def audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who did what and when: every landed log row with its audit event and error fields."""
    return R.audit_trail(_log(spark, tables_dir), _audit(spark, tables_dir))


ERROR_EVENTS_SQL = """
SELECT session_id, session_line_num, error_severity, sql_state_code,
       CASE WHEN upper(trim(error_severity)) = 'ERROR' THEN message END AS error_message,
       detail AS error_detail, hint AS error_hint, query AS error_query, query_pos AS error_query_pos
FROM landed_log
WHERE upper(trim(error_severity)) IN ('ERROR', 'FATAL', 'PANIC')
"""


def error_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed log rows with an error severity, with error fields as the trail shows them."""
    return R.error_events(_log(spark, tables_dir))


ERROR_SUMMARY_SQL = """
SELECT CAST(log_time_ist AS DATE) AS day, upper(trim(error_severity)) AS severity, sql_state_code, user_name,
       count(*) AS errors, count(DISTINCT session_id) AS sessions, min(message) AS example_message
FROM landed_log
WHERE upper(trim(error_severity)) IN ('WARNING', 'ERROR', 'FATAL', 'PANIC')
GROUP BY 1, 2, 3, 4
"""


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors per day, severity, SQL state and user."""
    return R.error_summary(_log(spark, tables_dir))


FAILED_LOGINS_SQL = """
SELECT CAST(log_time_ist AS DATE) AS day, user_name,
       regexp_replace(connection_from, ':[^:]*$', '') AS client,
       count(*) AS failures, min(log_time_ist) AS first_at, max(log_time_ist) AS last_at
FROM landed_log
WHERE sql_state_code = '28P01' AND upper(trim(error_severity)) = 'FATAL'
GROUP BY 1, 2, 3
"""


def failed_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed password logins per user and client address per day."""
    return R.failed_logins(_log(spark, tables_dir))


TABLE_WRITE_VOLUME_SQL = """
SELECT object_name, CAST(log_time_ist AS DATE) AS day, command,
       count(*) AS statements, sum(row_count) AS rows_affected
FROM landed_audit
WHERE class = 'WRITE' AND object_name IS NOT NULL
GROUP BY 1, 2, 3
"""


def table_write_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written per object and day by write command."""
    return R.table_write_volume(_audit(spark, tables_dir))


TOP_WRITTEN_OBJECTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows_affected DESC NULLS LAST, object_name) AS INT) AS rank,
       object_name, rows_affected, statements
FROM (SELECT object_name, sum(row_count) AS rows_affected, count(*) AS statements
      FROM landed_audit WHERE class = 'WRITE' AND object_name IS NOT NULL GROUP BY object_name)
ORDER BY rows_affected DESC NULLS LAST, object_name
LIMIT 10
"""


def top_written_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten objects with most rows written over the whole history."""
    return R.top_written_objects(_audit(spark, tables_dir))


SESSION_SUMMARY_SQL = """
WITH t AS (
  SELECT l.*, a.row_count AS a_rows, a.session_id IS NOT NULL AS audited
  FROM landed_log l LEFT JOIN landed_audit a
    ON l.session_id = a.session_id AND l.session_line_num = a.session_line_num
), f AS (
  SELECT session_id, user_name, database_name, application_name, session_start_time_ist,
         row_number() OVER (PARTITION BY session_id ORDER BY session_line_num) AS rn
  FROM landed_log
)
SELECT t.session_id, f.user_name, f.database_name, f.application_name, f.session_start_time_ist AS session_start,
       min(t.log_time_ist) AS first_at, max(t.log_time_ist) AS last_at, count(*) AS lines,
       count(*) FILTER (WHERE audited) AS audit_events,
       count(*) FILTER (WHERE upper(trim(t.error_severity)) IN ('ERROR', 'FATAL')) AS errors,
       coalesce(sum(t.a_rows), 0) AS rows_affected
FROM t JOIN f ON t.session_id = f.session_id AND f.rn = 1
GROUP BY t.session_id, f.user_name, f.database_name, f.application_name, f.session_start_time_ist
"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per session: who, from where, how long, what it did."""
    return R.session_summary(_log(spark, tables_dir), _audit(spark, tables_dir))


LONG_RUNNING_SESSIONS_SQL = """
SELECT s.session_id, f.user_name, s.max_age_ms, s.lines
FROM (SELECT session_id, max(duration_ms) AS max_age_ms, count(*) AS lines FROM landed_log GROUP BY session_id) s
JOIN (SELECT session_id, user_name,
             row_number() OVER (PARTITION BY session_id ORDER BY session_line_num) AS rn FROM landed_log) f
  ON s.session_id = f.session_id AND f.rn = 1
WHERE s.max_age_ms > 86400000
"""


def long_running_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose age in the history exceeds one day."""
    return R.long_running_sessions(_log(spark, tables_dir))


_TRAIL_EVENTS = """
FROM landed_audit a JOIN landed_log l
  ON l.session_id = a.session_id AND l.session_line_num = a.session_line_num
"""

BULK_DATA_CHANGES_SQL = (
    """
SELECT a.session_id, a.session_line_num, l.log_time_ist, l.user_name, a.command, a.object_name, a.row_count, a.statement
"""
    + _TRAIL_EVENTS
    + """
WHERE a.command = 'TRUNCATE TABLE' OR (a.command IN ('DELETE', 'UPDATE') AND a.row_count >= 1000)
"""
)


def bulk_data_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large or destructive data changes: truncations and big deletes or updates."""
    return R.bulk_data_changes(_log(spark, tables_dir), _audit(spark, tables_dir))


OUT_OF_HOURS_CHANGES_SQL = (
    """
SELECT a.session_id, a.session_line_num, l.log_time_ist, dayname(l.log_time_ist) AS weekday,
       l.user_name, a.class, a.command, a.object_name
"""
    + _TRAIL_EVENTS
    + """
WHERE a.class IN ('WRITE', 'DDL', 'ROLE')
  AND NOT (isodow(l.log_time_ist) BETWEEN 1 AND 5 AND hour(l.log_time_ist) >= 9 AND hour(l.log_time_ist) < 19)
"""
)


def out_of_hours_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write, DDL and role events outside business hours, IST wall-clock."""
    return R.out_of_hours_changes(_log(spark, tables_dir), _audit(spark, tables_dir))


MULTI_RELATION_STATEMENTS_SQL = """
SELECT session_id, statement_id, substatement_id, count(*) AS relations,
       list_sort(list_distinct(list(object_name))) AS objects,
       min(session_line_num) AS first_line
FROM landed_audit
GROUP BY 1, 2, 3
HAVING count(*) >= 2
"""


def multi_relation_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements that produced audit events on several relations."""
    return R.multi_relation_statements(_audit(spark, tables_dir))


def statement_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bind parameters of audited statements, one row per value."""
    return R.statement_parameters(_audit(spark, tables_dir))


SESSION_AGE_SQL = """
SELECT session_id, session_line_num,
       epoch_ms(log_time_ist) - epoch_ms(session_start_time_ist) AS age_ms,
       CAST(floor((epoch_ms(log_time_ist) - epoch_ms(session_start_time_ist)) / 86400000) AS INT) AS age_days
FROM landed_log
"""


def session_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed log row, its session's age: log time minus session start."""
    return R.session_age(_log(spark, tables_dir))


OBJECT_CHANGE_HISTORY_SQL = (
    """
SELECT a.session_id, a.session_line_num, l.log_time_ist, l.user_name, l.application_name,
       a.class, a.command, a.object_type, a.object_name, a.statement, a.row_count
"""
    + _TRAIL_EVENTS
    + """
WHERE a.class IN ('WRITE', 'DDL') AND a.object_name IS NOT NULL
"""
)


def object_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who changed which object, when, with what statement."""
    return R.object_change_history(_log(spark, tables_dir), _audit(spark, tables_dir))


USER_DAILY_ACTIVITY_SQL = (
    """
SELECT l.user_name, CAST(l.log_time_ist AS DATE) AS day, a.class, count(*) AS events,
       sum(a.row_count) AS rows_affected, count(DISTINCT a.object_name) AS objects
"""
    + _TRAIL_EVENTS
    + """
GROUP BY 1, 2, 3
"""
)


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day, audit events by class and rows written."""
    return R.user_daily_activity(_log(spark, tables_dir), _audit(spark, tables_dir))


DDL_CHANGE_LOG_SQL = (
    """
SELECT row_number() OVER (ORDER BY l.log_time_ist, a.session_id, a.session_line_num) AS seq,
       l.log_time_ist, l.user_name, a.command, a.object_type, a.object_name, a.statement
"""
    + _TRAIL_EVENTS
    + """
WHERE a.class = 'DDL'
"""
)


def ddl_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every schema change, in time order, for change review."""
    return R.ddl_change_log(_log(spark, tables_dir), _audit(spark, tables_dir))


ROLE_CHANGE_LOG_SQL = (
    """
SELECT a.session_id, a.session_line_num, l.log_time_ist, l.user_name, l.database_name, a.command, a.statement
"""
    + _TRAIL_EVENTS
    + """
WHERE a.class = 'ROLE'
"""
)


def role_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Privilege and role changes, for access reviews."""
    return R.role_change_log(_log(spark, tables_dir), _audit(spark, tables_dir))


FUNCTION_CALLS_SQL = (
    """
SELECT a.object_name, l.user_name, count(*) AS calls, min(l.log_time_ist) AS first_at, max(l.log_time_ist) AS last_at
"""
    + _TRAIL_EVENTS
    + """
WHERE a.class = 'FUNCTION'
GROUP BY 1, 2
"""
)


def function_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited function executions per function and user."""
    return R.function_calls(_log(spark, tables_dir), _audit(spark, tables_dir))


OBJECT_LIFECYCLE_SQL = """
SELECT object_name,
       max(log_time_ist) FILTER (WHERE starts_with(command, 'CREATE')) AS created_at,
       max(log_time_ist) FILTER (WHERE starts_with(command, 'ALTER')) AS altered_at,
       max(log_time_ist) FILTER (WHERE starts_with(command, 'DROP')) AS dropped_at,
       count(*) AS ddl_events
FROM landed_audit
WHERE class = 'DDL' AND object_name IS NOT NULL
GROUP BY object_name
"""


def object_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object, when it was last created, altered or dropped."""
    return R.object_lifecycle(_audit(spark, tables_dir))


HOURLY_AUDIT_COUNTS_SQL = """
SELECT date_trunc('hour', log_time_ist) AS hour, class, count(*) AS events, sum(row_count) AS rows_affected
FROM landed_audit
GROUP BY 1, 2
"""


def hourly_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit events per hour and class, as a time series."""
    return R.hourly_audit_counts(_audit(spark, tables_dir))


def approx_distinct_objects_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct objects each user touched per day."""
    return R.approx_distinct_objects_per_user(_log(spark, tables_dir), _audit(spark, tables_dir))


def session_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of session age per user."""
    return R.session_age_quantiles(_log(spark, tables_dir))


APPLICATION_ACTIVITY_SQL = """
SELECT l.application_name, count(DISTINCT l.session_id) AS sessions, count(DISTINCT l.user_name) AS users,
       count(a.session_id) AS audit_events,
       count(*) FILTER (WHERE upper(trim(l.error_severity)) = 'ERROR') AS errors
FROM landed_log l LEFT JOIN landed_audit a
  ON l.session_id = a.session_id AND l.session_line_num = a.session_line_num
GROUP BY l.application_name
"""


def application_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per client application: sessions, users and audit events."""
    return R.application_activity(_log(spark, tables_dir), _audit(spark, tables_dir))


def user_activity_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's day scored against that user's other days, to flag unusual access."""
    return R.user_activity_anomalies(_log(spark, tables_dir), _audit(spark, tables_dir))


ORPHAN_AUDIT_ROWS_SQL = """
SELECT a.session_id, a.session_line_num, a.log_file_path
FROM landed_audit a ANTI JOIN landed_log l
  ON l.session_id = a.session_id AND l.session_line_num = a.session_line_num
"""


def orphan_audit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit history rows with no parent log row."""
    orphans = quality.orphan_audit_rows(_audit(spark, tables_dir), _log(spark, tables_dir))
    return orphans.select("session_id", "session_line_num", "log_file_path")


def current_privileges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who holds which privilege on which object now, as far as the audited grants and revokes show."""
    return privileges.current_privileges(catalog.audit_history(spark, tables_dir), catalog.log_history(spark, tables_dir))
