"""Operators on the listing of log files: name filter, file dates, load order, status.

A listing has one row per file (``log_file_path``, ``size_bytes``, ...), so
these frames grow with the number of files, not with the log volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.functions import columns as C

STANDARD = "standard"
COMPAT = "compat"


def csv_log_files(listing: DataFrame) -> DataFrame:
    """Listed files named ``postgresql_*.csv`` (case-sensitive, any depth), with ``log_file_date``.

    ``log_file_date`` is null when the name holds no valid date.
    """
    named = listing.filter(C.is_csv_log_name(C.file_name("log_file_path")))
    return named.withColumn("log_file_date", C.file_date("log_file_path"))


def discover_log_files(listing: DataFrame) -> DataFrame:
    """CSV log files with their dates; a name without a valid date fails the job."""
    files = csv_log_files(listing)
    checked = F.when(
        F.col("log_file_date").isNull(),
        F.raise_error(F.concat(F.lit("log file name holds no yyyyMMdd date: "), F.col("log_file_path"))),
    ).otherwise(F.col("log_file_date"))
    return files.withColumn("log_file_date", checked.cast("date"))


def dated_log_files(listing: DataFrame) -> DataFrame:
    """CSV log files with a valid name date."""
    return csv_log_files(listing).filter(F.col("log_file_date").isNotNull())


def order_log_files(files: DataFrame, as_column: str = "position") -> DataFrame:
    """Number files 1, 2, ... by file date, ties broken by path: the load order.

    The window has no partition key; it runs over the file listing, one row
    per file, never over log rows.
    """
    order = Window.orderBy(F.col("log_file_date"), F.col("log_file_path"))
    return files.withColumn(as_column, F.row_number().over(order))


def select_pending_files(files: DataFrame, watermark: dt.date | None) -> DataFrame:
    """Files dated strictly after the watermark, or all files if there is none."""
    if watermark is None:
        return files
    return files.filter(F.col("log_file_date") > F.lit(watermark))


def files_from(files: DataFrame, start: dt.date) -> DataFrame:
    """Files dated on or after ``start``, for backfills that ignore the watermark."""
    return files.filter(F.col("log_file_date") >= F.lit(start))


def status_of(file_date: str, run_date: dt.date, mode: str = STANDARD):
    """ON-GOING for a file dated on (compat) or on or after (standard) the run's date, else COMPLETE.

    The legacy rule marks a future-dated file COMPLETE, which moves the
    watermark past files still being written; the standard rule does not.
    """
    run = F.lit(run_date)
    open_file = F.col(file_date) == run if mode == COMPAT else F.col(file_date) >= run
    return F.when(open_file, F.lit(schemas.STATUS_ONGOING)).otherwise(F.lit(schemas.STATUS_COMPLETE))


def with_file_status(files: DataFrame, batch_time: dt.datetime, mode: str = STANDARD) -> DataFrame:
    """Add ``batch_status``: the status each file would get from a run at ``batch_time``."""
    return files.withColumn("batch_status", status_of("log_file_date", batch_time.date(), mode))


def missing_log_days(files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per host, the days between the earliest and latest file date (over all hosts) without a file.

    ``hosts`` names the hosts to report on, as some may have no file with a valid date.

    The span is two scalars; each host expands it into its days, so rows grow
    with hosts and calendar days, not with log volume.
    """
    lo, hi = files.agg(F.min("log_file_date"), F.max("log_file_date")).first()
    if lo is None:
        return files.select("host_name", F.col("log_file_date").alias("day")).limit(0)
    grid = hosts.select("host_name").distinct().select("host_name", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    present = files.select("host_name", F.col("log_file_date").alias("day"))
    return grid.join(present, ["host_name", "day"], "left_anti")
