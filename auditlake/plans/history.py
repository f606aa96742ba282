"""The history store: log history, audit history and run ledger as Parquet tables.

Layout under one location::

    <location>/landed_log/    log rows, partitioned by log_date
    <location>/landed_audit/  session-audit events, partitioned by log_date
    <location>/load_ledger/   one row per file per run
    <location>/quarantine/<run>/ the bad records that a run found
    <location>/_staging/<run>/ staging tables of a run, dropped at its end

Histories are insert-only: a run appends new rows and never rewrites old
ones, so a crash leaves at most whole committed appends behind and a rerun
repairs the rest. Staging tables live in a folder owned by one run.

A reset or repair puts a new version of a table beside the old one, in
``<table>.v2`` and so on. The newest version counts; older ones stay until
an administrator deletes them, so running readers are not disturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake import schemas
from auditlake.operators import reports
from auditlake.plans.history_reports import AUDIT_TRAIL_SQL

LOG_TABLE = "landed_log"
AUDIT_TABLE = "landed_audit"
LEDGER_TABLE = "load_ledger"
PARTITION_COLUMN = "log_date"

# Each table's schema and whether it is partitioned, in the order in which a reset empties them: with the
# ledger gone first, a load after an interrupted reset reads every file again.
TABLES = {
    LEDGER_TABLE: (schemas.LEDGER_SCHEMA, False),
    AUDIT_TABLE: (schemas.AUDIT_LOG_SCHEMA, True),
    LOG_TABLE: (schemas.SERVER_LOG_SCHEMA, True),
}


class HistoryStore:
    """Tables of one loader deployment under ``location`` (any Spark-writable URI)."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.run_id = uuid.uuid4().hex[:12]
        self.versions = self._newest_versions()

    def begin_run(self) -> str:
        """Start a new run: later staging tables go to a folder of their own."""
        self.run_id = uuid.uuid4().hex[:12]
        return self.run_id

    # -- paths -----------------------------------------------------------
    def path(self, table: str) -> str:
        version = self.versions.get(table, 1)
        return f"{self.location}/{table}" if version == 1 else f"{self.location}/{table}.v{version}"

    def _newest_versions(self) -> dict[str, int]:
        """The newest version of each table that was ever replaced."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.location)
        names = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
        numbered = (name.rpartition(".v") for name in names)
        return dict(sorted((table, int(number)) for table, _, number in numbered if table in TABLES and number.isdigit()))

    def staging_path(self, name: str) -> str:
        return f"{self.location}/_staging/{self.run_id}/{name}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.location)
        return p.getFileSystem(conf), jvm

    def _exists(self, table: str) -> bool:
        fs, jvm = self._fs()
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(table))))

    # -- creation --------------------------------------------------------
    def init_tables(self) -> "HistoryStore":
        """Create any missing table empty. Existing tables are left as they are."""
        for table, (schema, _) in TABLES.items():
            if not self._exists(table):
                self._write(table, self.spark.createDataFrame([], schema))
        return self

    def reset(self) -> "HistoryStore":
        """Start all tables anew and empty, so that no earlier key or run counts."""
        self.begin_run()
        for table, (schema, _) in TABLES.items():
            self.replace(table, self.spark.createDataFrame([], schema))
        self.drop_staging()
        return self

    def adopt(
        self, log: DataFrame | None = None, audit: DataFrame | None = None, ledger: DataFrame | None = None
    ) -> "HistoryStore":
        """Append existing histories (for example exported from an earlier loader) to empty tables.

        Their rows are written where they are read, as a whole history is too much to shuffle for the sake of fewer files.
        """
        if log is not None:
            self._write(LOG_TABLE, log, gather=False)
        if audit is not None:
            self._write(AUDIT_TABLE, audit, gather=False)
        if ledger is not None:
            self.append_ledger(ledger)
        return self.init_tables()

    # -- reads -----------------------------------------------------------
    def _read(self, table: str) -> DataFrame:
        schema, partitioned = TABLES[table]
        if partitioned:
            schema = T.StructType(list(schema.fields) + [T.StructField(PARTITION_COLUMN, T.DateType())])
        return self.spark.read.schema(schema).parquet(self.path(table))

    def log(self) -> DataFrame:
        """The log history; ``log_date`` (the partition column) prunes reads by day."""
        return self._read(LOG_TABLE)

    def audit(self) -> DataFrame:
        return self._read(AUDIT_TABLE)

    def ledger(self) -> DataFrame:
        return self._read(LEDGER_TABLE)

    def audit_trail(self) -> DataFrame:
        """The audit trail over this store's histories: every log row with its audit event and error fields."""
        return reports.audit_trail(self.log(), self.audit())

    def create_view(self, name: str = "audit_trail") -> DataFrame:
        """Name the audit trail for SQL queries of this session. Call it again to see later loads."""
        self.audit_trail().createOrReplaceTempView(name)
        return self.spark.table(name)

    def publish_view(self, name: str = "audit_trail") -> None:
        """Name the audit trail in Spark's catalog, for all sessions and for as long as the catalog lasts.

        The view reads the store's folders anew for each query, so it shows later loads too. After a reset or
        repair, publish it again, as tables then lie in other folders.
        """
        text = AUDIT_TRAIL_SQL
        for table in (LOG_TABLE, AUDIT_TABLE):
            if self._read(table).isEmpty():  # a file without rows tells readers the columns
                first_day = f"{self.path(table)}/{PARTITION_COLUMN}=1970-01-01"
                self.spark.createDataFrame([], TABLES[table][0]).write.mode("append").parquet(first_day)
            text = text.replace(f"{table} ", f"parquet.`{self.path(table)}` ")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text}")

    # -- writes ----------------------------------------------------------
    def _write(self, table: str, rows: DataFrame, path: str | None = None, gather: bool = True) -> None:
        schema, partitioned = TABLES[table]
        rows = rows.select(*schema.fieldNames())
        if partitioned:
            rows = rows.withColumn(PARTITION_COLUMN, F.to_date(F.col("log_time_ist")))
        if partitioned and gather:
            # A day's rows meet in few tasks, so each day gets few files; large days are split again.
            rows = rows.hint("rebalance", PARTITION_COLUMN)
        writer = rows.write.mode("append")
        writer = writer.partitionBy(PARTITION_COLUMN) if partitioned else writer
        writer.parquet(path or self.path(table))

    def append_log(self, rows: DataFrame) -> None:
        self._write(LOG_TABLE, rows)

    def append_audit(self, rows: DataFrame) -> None:
        self._write(AUDIT_TABLE, rows)

    def append_ledger(self, rows: DataFrame) -> None:
        self._write(LEDGER_TABLE, rows)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` the table's new version. It is written aside first, so a crash leaves the old version in use."""
        version = self.versions.get(table, 1) + 1
        aside = self.staging_path(f"{table}.v{version}")
        self._write(table, rows, aside)
        fs, jvm = self._fs()
        source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (aside, f"{self.location}/{table}.v{version}"))
        if fs.exists(target) or not fs.rename(source, target):
            raise RuntimeError(f"{target.toString()} was made by another run")
        self.versions[table] = version

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Truncate-and-load staging table ``name`` of this run, then read it back.

        Staging cuts the lineage: later steps read the written rows instead of
        recomputing them, and a lost executor re-reads files rather than
        re-running the whole plan. Zstandard writes a third less than Parquet's default in the same time.
        """
        path = self.staging_path(name)
        df.write.mode("overwrite").parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def quarantine(self, bad: DataFrame) -> DataFrame:
        """Keep the bad records of this run, then read them back."""
        path = f"{self.location}/quarantine/{self.run_id}"
        bad.write.parquet(path)
        return self.spark.read.schema(bad.schema).parquet(path)

    def drop_staged(self, *names: str) -> None:
        """Remove staging tables that this run wrote and no longer needs."""
        fs, jvm = self._fs()
        for name in names:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.staging_path(name)), True)

    def drop_staging(self) -> None:
        """Remove this run's staging folder (made by this run only)."""
        fs, jvm = self._fs()
        fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.location}/_staging/{self.run_id}"), True)
