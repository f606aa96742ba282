"""File names and dates, load order, pending files, status and ledger rows."""

import datetime as dt

import pytest

from auditlake.operators import files as files_ops
from auditlake.operators import ledger as ledger_ops
from auditlake import schemas


def _listing(spark, paths):
    return spark.createDataFrame([(p, "h1", 10) for p in paths], "log_file_path string, host_name string, size_bytes long")


def test_names_and_dates(spark):
    paths = [
        "/a_b/postgresql_20240102.csv",
        "/x/postgresql_20240102_1200.csv",
        "/x/postgresql_20240102.log",
        "/x/Postgresql_20240103.csv",
    ]
    got = {r.log_file_path: r.log_file_date for r in files_ops.discover_log_files(_listing(spark, paths)).collect()}
    assert got == {"/a_b/postgresql_20240102.csv": dt.date(2024, 1, 2), "/x/postgresql_20240102_1200.csv": dt.date(2024, 1, 2)}


def test_name_without_date_fails(spark):
    with pytest.raises(Exception):
        files_ops.discover_log_files(_listing(spark, ["/x/postgresql_latest.csv"])).collect()


def test_order_pending_and_status(spark):
    paths = ["/b/postgresql_20240103.csv", "/a/postgresql_20240103.csv", "/a/postgresql_20240101.csv", "/a/postgresql_20240109.csv"]
    files = files_ops.dated_log_files(_listing(spark, paths))
    ordered = [r.log_file_path for r in files_ops.order_log_files(files).orderBy("position").collect()]
    assert ordered == ["/a/postgresql_20240101.csv", "/a/postgresql_20240103.csv", "/b/postgresql_20240103.csv", "/a/postgresql_20240109.csv"]
    pending = files_ops.select_pending_files(files, dt.date(2024, 1, 1))
    assert pending.count() == 3
    run = dt.datetime(2024, 1, 3, 5, 0)
    std = {r.log_file_path: r.batch_status for r in files_ops.with_file_status(files, run).collect()}
    compat = {r.log_file_path: r.batch_status for r in files_ops.with_file_status(files, run, "compat").collect()}
    assert std["/a/postgresql_20240101.csv"] == "COMPLETE" and std["/a/postgresql_20240103.csv"] == "ON-GOING"
    assert std["/a/postgresql_20240109.csv"] == "ON-GOING" and compat["/a/postgresql_20240109.csv"] == "COMPLETE"


def test_watermark_counts_padded_status(spark):
    rows = [
        (1, dt.datetime(2024, 1, 2, 5), "AUTO", "/p1", dt.date(2024, 1, 1), 3, " complete "),
        (2, dt.datetime(2024, 1, 2, 5), "AUTO", "/p2", dt.date(2024, 1, 2), 0, "ON-GOING"),
    ]
    ledger = spark.createDataFrame(rows, schemas.LEDGER_SCHEMA)
    assert ledger_ops.completed_watermark(ledger) == dt.date(2024, 1, 1)
    assert ledger_ops.completed_watermark(ledger.limit(0)) is None
    assert ledger_ops.last_batch_id(ledger) == 2


def test_ledger_entries_ids_counts_and_time(spark):
    files = spark.createDataFrame(
        [("/p/postgresql_20240102.csv", dt.date(2024, 1, 2)), ("/p/postgresql_20240101.csv", dt.date(2024, 1, 1))],
        "log_file_path string, log_file_date date",
    )
    counts = spark.createDataFrame([("/p/postgresql_20240101.csv", 3)], "log_file_path string, inserted_rows long")
    run = dt.datetime(2024, 1, 2, 5, 0, 0, 123_600)
    rows = ledger_ops.ledger_entries(files, counts, 7, run, "MANUAL").orderBy("batch_id").collect()
    assert [(r.batch_id, r.inserted_rows, r.batch_status) for r in rows] == [(8, 3, "COMPLETE"), (9, 0, "ON-GOING")]
    assert rows[0].batch_time_ist == dt.datetime(2024, 1, 2, 5, 0, 0, 124_000)
    assert rows[0].batch_type == "MANUAL"


def test_missing_days(spark):
    listing = spark.createDataFrame(
        [("/h1/postgresql_20240101.csv", "h1"), ("/h1/postgresql_20240104.csv", "h1"), ("/h2/postgresql_20240102.csv", "h2"), ("/h3/postgresql_20249999.csv", "h3")],
        "log_file_path string, host_name string",
    )
    files = files_ops.dated_log_files(listing)
    got = sorted((r.host_name, r.day.day) for r in files_ops.missing_log_days(files, listing).collect())
    assert got == [("h1", 2), ("h1", 3), ("h2", 1), ("h2", 3), ("h2", 4), ("h3", 1), ("h3", 2), ("h3", 3), ("h3", 4)]


def test_run_report_labels_one_runs_rows_in_order(spark):
    files = spark.createDataFrame(
        [("/p/postgresql_20240102.csv", dt.date(2024, 1, 2)), ("/p/postgresql_20240101.csv", dt.date(2024, 1, 1))],
        "log_file_path string, log_file_date date",
    )
    run, other = dt.datetime(2024, 1, 2, 5), dt.datetime(2024, 1, 3, 5)
    ledger = ledger_ops.ledger_entries(files, None, 0, run, "AUTO").union(ledger_ops.ledger_entries(files, None, 2, other, "AUTO"))
    report = ledger_ops.run_report(ledger, run)
    assert report.columns == ["Batch ID", "Log File Date", "Log File Name", "Inserted Rows", "Log Status"]
    assert [tuple(r) for r in report.collect()] == [
        (1, "2024-01-01", "/p/postgresql_20240101.csv", 0, "COMPLETE"),
        (2, "2024-01-02", "/p/postgresql_20240102.csv", 0, "ON-GOING"),
    ]
