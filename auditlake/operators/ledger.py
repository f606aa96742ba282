"""Operators on the run ledger: watermark, new ledger rows, reconciliation, run report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.operators import files as files_ops


def completed_watermark_frame(ledger: DataFrame) -> DataFrame:
    """One row: the latest file date among ledger rows whose trimmed, upper-cased status is COMPLETE."""
    complete = F.upper(F.trim(F.col("batch_status"))) == F.lit(schemas.STATUS_COMPLETE)
    return ledger.agg(F.max(F.when(complete, F.col("log_file_date"))).cast("date").alias("watermark"))


def completed_watermark(ledger: DataFrame) -> dt.date | None:
    """The watermark as a value: one aggregate over the ledger."""
    return completed_watermark_frame(ledger).first()[0]


def last_batch_id(ledger: DataFrame) -> int:
    """The largest batch id in the ledger, 0 for an empty ledger."""
    value = ledger.agg(F.max("batch_id")).first()[0]
    return int(value) if value is not None else 0


def batch_timestamp(batch_time: dt.datetime) -> dt.datetime:
    """A run's time rounded to whole milliseconds, as the ledger stores it."""
    micros = batch_time.microsecond
    rounded = batch_time.replace(microsecond=0) + dt.timedelta(milliseconds=round(micros / 1000))
    return rounded


def batch_time_literal(batch_time: dt.datetime):
    """``timestamp_ntz`` literal of a run time, built from text so that no zone applies."""
    ts = batch_timestamp(batch_time)
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]).cast("timestamp_ntz")


def ledger_entries(
    processed: DataFrame,
    counts: DataFrame | None,
    previous_batch_id: int,
    batch_time: dt.datetime,
    batch_type: str,
    mode: str = files_ops.STANDARD,
) -> DataFrame:
    """The ledger rows a run appends: one per processed file, even if it inserted nothing.

    ``processed`` has ``log_file_path`` and ``log_file_date``; ``counts`` has
    ``log_file_path`` and ``inserted_rows`` (files absent from it inserted 0).
    Ids continue after ``previous_batch_id`` in load order. The window runs
    over the processed files, one row per file.
    """
    rows = processed.select("log_file_path", "log_file_date")
    if counts is not None:
        rows = rows.join(counts.select("log_file_path", "inserted_rows"), "log_file_path", "left")
    else:
        rows = rows.withColumn("inserted_rows", F.lit(None))
    order = Window.orderBy(F.col("log_file_date"), F.col("log_file_path"))
    return rows.select(
        (F.lit(previous_batch_id) + F.row_number().over(order)).cast("bigint").alias("batch_id"),
        batch_time_literal(batch_time).alias("batch_time_ist"),
        F.lit(batch_type).alias("batch_type"),
        F.col("log_file_path"),
        F.col("log_file_date").cast("date").alias("log_file_date"),
        F.coalesce(F.col("inserted_rows"), F.lit(0)).cast("int").alias("inserted_rows"),
        files_ops.status_of("log_file_date", batch_time.date(), mode).alias("batch_status"),
    )


def run_report(ledger: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """One run's ledger rows in id order, labelled for a run report."""
    run = ledger.filter(F.col("batch_time_ist") == batch_time_literal(batch_time))
    return run.orderBy("batch_id").select(
        F.col("batch_id").alias("Batch ID"),
        F.col("log_file_date").cast("string").alias("Log File Date"),
        F.col("log_file_path").alias("Log File Name"),
        F.col("inserted_rows").alias("Inserted Rows"),
        F.col("batch_status").alias("Log Status"),
    )


def inserted_per_file(log_history: DataFrame) -> DataFrame:
    """Per (source file, run), the log rows the history holds from it."""
    return log_history.groupBy("log_file_path", "batch_time_ist").agg(F.count(F.lit(1)).alias("inserted_rows"))


def ledger_reconciliation(ledger: DataFrame, log_history: DataFrame) -> DataFrame:
    """Compare the ledger's inserted counts with the history's rows per (file, run).

    Both sides are aggregated before the join, so the join sees one row per
    (file, run) on each side.
    """
    claimed = ledger.groupBy("log_file_path", "batch_time_ist").agg(
        F.sum("inserted_rows").cast("bigint").alias("ledger_rows")
    )
    held = inserted_per_file(log_history).withColumnRenamed("inserted_rows", "history_rows")
    joined = claimed.join(held, ["log_file_path", "batch_time_ist"], "full_outer")
    return joined.select(
        "log_file_path",
        "batch_time_ist",
        "ledger_rows",
        F.coalesce(F.col("history_rows"), F.lit(0)).cast("bigint").alias("history_rows"),
        F.coalesce(F.col("ledger_rows") == F.col("history_rows"), F.lit(False)).alias("matches"),
    )


def skipped_files(files: DataFrame, ledger: DataFrame, watermark: dt.date | None) -> DataFrame:
    """Dated CSV log files that no run recorded and that the watermark would skip."""
    if watermark is None:
        return files.limit(0)
    older = files.filter(F.col("log_file_date") <= F.lit(watermark))
    return older.join(ledger.select("log_file_path"), "log_file_path", "left_anti")
