"""Access to the lake's tables: one Parquet table per name under a root folder.

The loader works with five tables:

* ``pg_log_record``: raw csvlog records, text as found in the files;
* ``pg_log_file``: listing of the log directories;
* ``load_ledger``: one row per file per load run;
* ``landed_log``: history of loaded log rows;
* ``landed_audit``: history of loaded session-audit events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORDS = "pg_log_record"
LISTING = "pg_log_file"
LEDGER = "load_ledger"
LOG_HISTORY = "landed_log"
AUDIT_HISTORY = "landed_audit"

TABLE_NAMES = (RECORDS, LISTING, LEDGER, LOG_HISTORY, AUDIT_HISTORY)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECORDS)


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LISTING)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEDGER)


def log_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOG_HISTORY)


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, AUDIT_HISTORY)
