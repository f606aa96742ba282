"""Reports that show whether the log history and its ledger are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.functions import columns as C
from auditlake.sources import catalog

RESTORED_LEDGER = "restored_ledger"

LEDGER_GAPS_SQL = """
SELECT 'no_history' AS kind, batch_id, NULL AS session_id, NULL AS session_line_num, log_file_path, batch_time_ist, inserted_rows
FROM restored_ledger WHERE inserted_rows > 0 AND log_file_path NOT IN (SELECT log_file_path FROM landed_log)
UNION ALL
SELECT 'no_ledger', NULL, session_id, session_line_num, log_file_path, batch_time_ist, NULL FROM landed_log h
WHERE NOT EXISTS (SELECT 1 FROM restored_ledger l
                  WHERE l.log_file_path = h.log_file_path AND l.batch_time_ist = h.batch_time_ist)
"""


def ledger_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose file left nothing in the log history, and log rows whose file and run the ledger lacks."""
    ledger, log = catalog.read_table(spark, tables_dir, RESTORED_LEDGER), catalog.log_history(spark, tables_dir)
    run = ["log_file_path", "batch_time_ist"]
    lost = ledger.where("inserted_rows > 0").join(log.select("log_file_path").distinct(), "log_file_path", "left_anti")
    unlisted = log.join(ledger.select(*run).distinct(), run, "left_anti")
    lost = lost.select(F.lit("no_history").alias("kind"), "batch_id", *run, F.col("inserted_rows").cast("int"))
    unlisted = unlisted.select(F.lit("no_ledger").alias("kind"), *schemas.KEY, *run)
    columns = ["kind", "batch_id", *schemas.KEY, *run, "inserted_rows"]
    return lost.unionByName(unlisted, allowMissingColumns=True).select(*columns)


MISSING_LOG_LINES_SQL = r"""
WITH raw AS (SELECT session_id, TRY_CAST(session_line_num AS BIGINT) AS line, NULL::TIMESTAMP AS landed,
                    TRY_CAST(replace(log_time_ist, ' IST', '') AS TIMESTAMP) AS seen
             FROM pg_log_record WHERE regexp_full_match(session_line_num, '\s*[+-]?\d+\s*')
             UNION ALL SELECT session_id, session_line_num, log_time_ist, NULL FROM landed_log),
     held AS (SELECT session_id, line, coalesce(min(landed), min(seen)) AS resumed_at FROM raw
              WHERE session_id IS NOT NULL AND line >= 1 GROUP BY 1, 2),
     gaps AS (SELECT *, lag(line, 1, 0) OVER (PARTITION BY session_id ORDER BY line) AS before FROM held)
SELECT session_id, before + 1 AS first_missing, line - 1 AS last_missing, line - before - 1 AS missing_lines, resumed_at
FROM gaps WHERE line > before + 1
"""

LINES_A_PART = 100_000


def missing_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of line numbers that a session must have written but no history or log file holds.

    Lines are compared within parts of a session, so that a very long session is not left to one task; the first
    line of a part follows the last one of the part before.
    """
    landed = catalog.log_history(spark, tables_dir).select(
        "session_id", F.col("session_line_num").alias("line"), F.col("log_time_ist").alias("landed")
    )
    read = catalog.records(spark, tables_dir).select(
        "session_id", C.typed_field("session_line_num").alias("line"), C.parse_ist("log_time_ist").alias("seen")
    )
    lines = landed.unionByName(read, allowMissingColumns=True).where("session_id is not null and line >= 1")
    held = lines.groupBy("session_id", "line").agg(F.coalesce(F.min("landed"), F.min("seen")).alias("resumed_at"))
    held = held.withColumn("part", F.floor(F.col("line") / LINES_A_PART))
    ends = held.groupBy("session_id", "part").agg(F.max("line").alias("end"))
    earlier = F.lag("end", 1, 0).over(Window.partitionBy("session_id").orderBy("part"))
    within = F.lag("line").over(Window.partitionBy("session_id", "part").orderBy("line"))
    before = held.withColumn("within", within).join(ends.withColumn("earlier", earlier), ["session_id", "part"])
    gaps = before.withColumn("before", F.coalesce("within", "earlier")).where("line > before + 1")
    return gaps.selectExpr(
        "session_id", "before + 1 AS first_missing", "line - 1 AS last_missing", "line - before - 1 AS missing_lines", "resumed_at"
    )
