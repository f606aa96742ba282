"""Jobs over the file listing and the run ledger of a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions import columns as C
from auditlake.operators import files as files_ops
from auditlake.operators import ledger as ledger_ops
from auditlake.operators import quality
from auditlake.plans.load import records_of_files
from auditlake.sources import catalog


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return catalog.listing(spark, root)


def discover_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV server-log files at any depth with their name dates; a name without a date fails the job."""
    files = files_ops.discover_log_files(_listing(spark, tables_dir))
    return files.select("log_file_path", "log_file_date", "size_bytes")


ORDERED_LOG_FILES_SQL = """
SELECT log_file_path, log_file_date,
       CAST(row_number() OVER (ORDER BY log_file_date, log_file_path) AS INT) AS position
FROM (SELECT log_file_path,
             CAST(try_strptime(split_part(regexp_replace(file_name, '\\.[^.]*$', ''), '_', 2), '%Y%m%d') AS DATE)
               AS log_file_date
      FROM pg_log_file
      WHERE regexp_matches(file_name, '^postgresql_.*\\.csv$'))
WHERE log_file_date IS NOT NULL
"""


def ordered_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed CSV log files with a valid name date, numbered in load order."""
    files = files_ops.dated_log_files(_listing(spark, tables_dir))
    ordered = files_ops.order_log_files(files, "position")
    return ordered.select("log_file_path", "log_file_date", F.col("position").cast("int"))


COMPLETED_WATERMARK_SQL = """
SELECT max(log_file_date) FILTER (WHERE upper(trim(batch_status)) = 'COMPLETE') AS watermark FROM load_ledger
"""


def completed_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the latest log-file date the ledger marks complete."""
    return ledger_ops.completed_watermark_frame(catalog.ledger(spark, tables_dir))


def pending_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files a run must read: CSV logs dated after the watermark, in load order."""
    watermark = ledger_ops.completed_watermark(catalog.ledger(spark, tables_dir))
    files = files_ops.dated_log_files(_listing(spark, tables_dir))
    pending = files_ops.order_log_files(files_ops.select_pending_files(files, watermark), "load_order")
    return pending.select(
        "log_file_path",
        "log_file_date",
        F.col("load_order").cast("int"),
        F.lit(watermark).cast("date").alias("watermark"),
    )


def file_status(spark: SparkSession, tables_dir: str, batch_time: dt.datetime, mode: str = files_ops.STANDARD) -> DataFrame:
    """Status each CSV log file would get if loaded by a run at ``batch_time``."""
    files = files_ops.dated_log_files(_listing(spark, tables_dir))
    return files_ops.with_file_status(files, batch_time, mode).select("log_file_path", "log_file_date", "batch_status")


def quarantine_summary(spark: SparkSession, tables_dir: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """For each file that the next run reads, how many bad records it holds by reason and whether it would stop the run."""
    watermark = ledger_ops.completed_watermark(catalog.ledger(spark, tables_dir))
    pending = files_ops.select_pending_files(files_ops.dated_log_files(_listing(spark, tables_dir)), watermark)
    batch = records_of_files(catalog.records(spark, tables_dir), pending)
    return quality.problems_per_file(quality.record_problems(batch, database), pending)


def skipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV log files no run has recorded that the watermark would skip."""
    ledger = catalog.ledger(spark, tables_dir)
    watermark = ledger_ops.completed_watermark(ledger)
    files = files_ops.dated_log_files(_listing(spark, tables_dir))
    return ledger_ops.skipped_files(files, ledger, watermark).select("log_file_path", "log_file_date", "size_bytes")


def missing_log_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days in the span with no CSV log file for a host."""
    listing = _listing(spark, tables_dir)
    return files_ops.missing_log_days(files_ops.dated_log_files(listing), files_ops.discover_log_files(listing))


INSERTED_PER_FILE_SQL = """
SELECT log_file_path, batch_time_ist, count(*) AS inserted_rows FROM landed_log GROUP BY 1, 2
"""


def inserted_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file and run, the log rows the history holds."""
    return ledger_ops.inserted_per_file(catalog.log_history(spark, tables_dir))


LEDGER_RECONCILIATION_SQL = """
WITH l AS (SELECT log_file_path, batch_time_ist, sum(inserted_rows) AS ledger_rows FROM load_ledger GROUP BY 1, 2),
     h AS (SELECT log_file_path, batch_time_ist, count(*) AS history_rows FROM landed_log GROUP BY 1, 2)
SELECT coalesce(l.log_file_path, h.log_file_path) AS log_file_path,
       coalesce(l.batch_time_ist, h.batch_time_ist) AS batch_time_ist,
       l.ledger_rows, coalesce(h.history_rows, 0) AS history_rows,
       coalesce(l.ledger_rows = h.history_rows, false) AS matches
FROM l FULL OUTER JOIN h ON l.log_file_path = h.log_file_path AND l.batch_time_ist = h.batch_time_ist
"""


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's inserted counts against the history's rows per file and run."""
    return ledger_ops.ledger_reconciliation(catalog.ledger(spark, tables_dir), catalog.log_history(spark, tables_dir))
