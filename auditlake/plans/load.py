"""The audit-log loader: incremental, backfill and full-history loads.

A load takes raw records of a set of files (from csvlog files or a record
table), validates them, merges new log rows and session-audit events into
the insert-only histories and appends one ledger row per file.

All pending files go through one plan instead of a loop over files. Loading
files one at a time in date order keeps, for each key, the copy from the
earliest file; :func:`auditlake.operators.records.first_seen` gives that
result as one aggregation.

Write order is log history, then audit history, then ledger. The audit merge
reads all clean rows of the batch, not only the new log rows, so a rerun after
a crash between the writes restores missing audit events.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.functions import audit as A
from auditlake.functions import columns as C
from auditlake.operators import audit as audit_ops
from auditlake.operators import files as files_ops
from auditlake.operators import ledger as ledger_ops
from auditlake.operators import quality
from auditlake.operators import records as record_ops
from auditlake.plans.history import HistoryStore

# Up to this many batch keys, the merge probes history with a broadcast of the
# batch keys instead of shuffling all history keys.
BROADCAST_KEY_LIMIT = 2_000_000

# Up to this many files, the file list joins records as a broadcast.
BROADCAST_FILE_LIMIT = 200_000

# Up to this many bitmaps of 4 kB, each for 32,768 rows, are sent to all tasks.
BROADCAST_BITMAP_LIMIT = 50_000

# Numbers the rows of a staged batch, so that chosen ones can be fetched whole.
ROW = "batch_row"

STOP = "stop"
SKIP_ROWS = "skip_rows"


@dataclass
class LoadResult:
    """What a load run did: its ledger rows, the rows with its time in both histories, and the bad records."""

    ledger: DataFrame
    inserted_log: DataFrame
    inserted_audit: DataFrame
    quarantine: DataFrame | None
    blocked_file: str | None
    batch_time: dt.datetime

    def report(self, store: HistoryStore) -> DataFrame:
        return ledger_ops.run_report(store.ledger(), self.batch_time)


def records_of_files(records: DataFrame, files: DataFrame, n_files: int | None = None) -> DataFrame:
    """Raw records of the given files, with the file's ``file_date``.

    The file list is one row per file; it is broadcast while its row count is
    within :data:`BROADCAST_FILE_LIMIT` and shuffled otherwise.
    """
    wanted = files.select("log_file_path", F.col("log_file_date").alias("file_date"))
    if n_files is None:
        n_files = wanted.count()
    if n_files <= BROADCAST_FILE_LIMIT:
        wanted = F.broadcast(wanted)
    return records.join(wanted, "log_file_path")


def insert_only(source: DataFrame, target_keys: DataFrame, n_source: int | None = None) -> DataFrame:
    """Rows of ``source`` whose key is not in ``target_keys``.

    For a batch within :data:`BROADCAST_KEY_LIMIT` keys, history keys are first
    semi-joined against the broadcast batch keys, which leaves at most one hit
    per batch key; the anti join then broadcasts those hits. Larger batches
    use a shuffled anti join, where adaptive execution splits skewed partitions.
    """
    key = schemas.KEY
    if n_source is None:
        n_source = source.count()
    if n_source <= BROADCAST_KEY_LIMIT:
        hits = target_keys.join(F.broadcast(source.select(*key)), key, "left_semi").distinct()
        return source.join(F.broadcast(hits), key, "left_anti")
    return source.join(target_keys, key, "left_anti")


def unseen(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows whose key the history lacks.

    Only session ids within the batch's range are looked up. An id begins with its session's start time, so the
    statistics of Parquet files rule out most of a history that is stored by day.
    """
    n, first, last = rows.agg(F.count("*"), F.min("session_id"), F.max("session_id")).first()
    near = history.where(F.col("session_id").between(F.lit(first), F.lit(last)))
    return insert_only(rows, near.select(*schemas.KEY), n)


def clean_typed(batch: DataFrame, database: str) -> DataFrame:
    """Database filter, blank cleaning and typing of a raw batch, with its rows numbered once it is staged."""
    clean = record_ops.clean_records(batch, database)
    return record_ops.with_typed_fields(clean).withColumn(ROW, F.monotonically_increasing_id())


def valid_rows(typed: DataFrame) -> DataFrame:
    """Typed rows whose required fields are all present."""
    return record_ops.required_present(typed)


def new_places(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Numbers of the rows to insert: those whose key the history lacks, one a key, earliest file first.

    An empty history, as in a first or full load, lacks them all, so the batch is not read again to look its keys up.
    """
    places = rows.select(*schemas.KEY, "file_date", "log_file_path", "record_no", ROW)
    if not history.isEmpty():
        places = unseen(places, history)
    return record_ops.first_seen(places).select(ROW)


def numbered_rows(store: HistoryStore, name: str, rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """The staged ``rows`` whose number is in ``numbers``.

    The numbers are staged under ``name`` as bitmaps, one bit a row. These are small enough to send to all tasks, so the
    rows with their messages are neither shuffled nor sorted to find the chosen ones.
    """
    bucket, position = F.bitmap_bucket_number(ROW), F.bitmap_bit_position(ROW)
    bits = store.stage(name, numbers.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits")))
    if bits.count() <= BROADCAST_BITMAP_LIMIT:
        bits = F.broadcast(bits)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    chosen = byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0
    return rows.join(bits, bucket == F.col("_bucket")).where(chosen).drop("_bucket", "_bits")


def merge_server_log(store: HistoryStore, typed: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """Insert-only merge of a staged, typed batch into the log history; returns the inserted rows, with age and lineage.

    They are chosen by key and place alone; messages and other wide columns are read for the chosen ones only.
    """
    fresh = numbered_rows(store, "new_log_rows", typed, new_places(valid_rows(typed), store.log()))
    inserted = fresh.select(
        *schemas.LOG_FIELD_NAMES,
        C.millis_between("session_start_time_ist", "log_time_ist").alias("duration_ms"),
        ledger_ops.batch_time_literal(batch_time).alias("batch_time_ist"),
        "log_file_path",
    )
    store.append_log(inserted)
    return inserted


def merge_audit_log(store: HistoryStore, typed: DataFrame, batch_time: dt.datetime, mode: str = A.STANDARD) -> DataFrame:
    """Insert-only merge of a batch's session-audit events into the audit history; returns the inserted events."""
    events = audit_ops.audit_events(typed, mode).filter(~F.col("bad"))
    events = store.stage("audit_events", events.select("file_date", "log_file_path", "record_no", ROW, *schemas.AUDIT_EVENT_NAMES))
    return merge_events(store, events, batch_time)


def merge_events(store: HistoryStore, events: DataFrame, batch_time: dt.datetime) -> DataFrame:
    """Insert-only merge of staged, numbered audit events into the audit history; returns the inserted events."""
    events = events.where(F.col("session_id").isNotNull() & F.col("session_line_num").isNotNull())
    fresh = numbered_rows(store, "new_audit_rows", events, new_places(events, store.audit()))
    inserted = fresh.select(
        *schemas.AUDIT_EVENT_NAMES,
        ledger_ops.batch_time_literal(batch_time).alias("batch_time_ist"),
        "log_file_path",
    )
    store.append_audit(inserted)
    return inserted


def with_events(records: DataFrame, database: str, mode: str) -> DataFrame:
    """Add to each record the fields of its session-audit event, if the database filter keeps it and it has one.

    ``event`` tells whether there is a readable one, and ``audit`` whether there is one that stops a load.
    """
    payload = F.when(C.in_target_database(database) & A.is_session_audit("message"), A.session_payload("message"))
    found = records.withColumns({"payload": payload, "event": payload.isNotNull()})
    events = audit_ops.recover_object_names(audit_ops.parse_audit_events(found, mode), mode)
    rejected = quality.rejected_event(F.col("bad"), F.col("object_type"), F.col("object_name"), mode)
    return events.withColumns({"audit": F.col("event") & rejected, "event": F.col("event") & ~F.col("bad")}).drop("bad")


def checked_batch(records: DataFrame, database: str, mode: str = A.STANDARD) -> DataFrame:
    """All raw records of a batch, cleaned, typed and numbered, with their audit events and flags on what the files held.

    ``kept`` tells whether the database filter keeps a record, ``key_text`` is its key as the file has it, ``null`` tells whether
    a required field is missing, and ``cast`` whether a value did not cast. Once this is staged, validation and merges read it, and
    no record is read, cast or parsed twice.
    """
    records = with_events(records, database, mode)
    names = [n for n in schemas.LOG_FIELD_NAMES if n not in schemas.TEXT_FIELDS]
    # Values are cast under names of their own first, which the flag and the final columns then share.
    typed = {n: f"_typed_{n}" for n in names}
    read = records.withColumns(
        {
            "kept": C.in_target_database(database),
            "key_text": F.struct("session_id", "session_line_num"),
            "null": quality.problem_flags(database, mode)["null"],
            **{t: C.typed_field(n) for n, t in typed.items()},
        }
    )
    cast_failed = reduce(or_, [F.col(n).isNotNull() & F.col(t).isNull() for n, t in typed.items()])
    checked = record_ops.blank_to_null(read).withColumn("cast", cast_failed)
    checked = checked.withColumns({n: F.col(t) for n, t in typed.items()}).drop(*typed.values())
    return checked.withColumn(ROW, F.monotonically_increasing_id())


def validate_files(flags: DataFrame, files: DataFrame, store: HistoryStore) -> tuple[DataFrame, tuple[dt.date, str] | None]:
    """Bad records of a batch with their reasons, and the first file in load order holding any.

    ``flags`` has the staged records' keys as text and their problem flags. Returns the bad records (``log_file_path``,
    ``record_no``, ``reason``, ``blocking``), read from the run's quarantine table, and the (date, path) of the blocking
    file, or None. Repeated keys are staged, so that Spark knows how few they are before it joins them.
    """
    repeated = store.stage("repeated_keys", quality.duplicate_keys(flags))
    bad = store.quarantine(quality.reasons(quality.with_duplicates(flags, repeated)))
    dated = bad.join(files.select("log_file_path", "log_file_date"), "log_file_path")
    first = dated.agg(F.min(F.struct("log_file_date", "log_file_path")).alias("f")).first()["f"]
    blocking = (first.log_file_date, first.log_file_path) if first is not None else None
    block_path = F.lit(blocking[1]) if blocking else F.lit(None).cast("string")
    flagged = bad.withColumn("blocking", F.coalesce(F.col("log_file_path") == block_path, F.lit(False)))
    return flagged, blocking


def files_before(rows: DataFrame, blocking: tuple[dt.date, str] | None, date: str = "log_file_date") -> DataFrame:
    """Files, or records of files, strictly before the blocking file in load order (all if none blocks)."""
    if blocking is None:
        return rows
    d, p = blocking
    return rows.filter((F.col(date) < F.lit(d)) | ((F.col(date) == F.lit(d)) & (F.col("log_file_path") < F.lit(p))))


def stage_file_list(store: HistoryStore, files: DataFrame) -> DataFrame:
    """Path and date of the given files, staged.

    In a join with a list that is still to be filtered, Spark would try the patterns for file names on each record's path as well.
    """
    return store.stage("files", files.select("log_file_path", "log_file_date"))


def load_files(
    store: HistoryStore,
    records: DataFrame,
    files: DataFrame | None,
    batch_time: dt.datetime,
    batch_type: str = "AUTO",
    database: str = C.DEFAULT_DATABASE,
    mode: str = A.STANDARD,
    on_invalid: str = STOP,
    once_per_run: bool = False,
) -> LoadResult:
    """Load the given files' records into the store.

    ``files`` has ``log_file_path`` and ``log_file_date``; without it, all files among the records are loaded. With ``on_invalid``
    ``stop``, a file holding a bad record and every later file are left out
    (earlier files load) and ``blocked_file`` names it; with ``skip_rows``,
    records missing a required field or holding an uncastable value are
    dropped and every file loads. With ``once_per_run``, a file that already
    has a ledger row for ``batch_time`` gets no second one, so replaying a run
    with the same time leaves the ledger unchanged.
    """
    if on_invalid not in (STOP, SKIP_ROWS):
        raise ValueError(f"unknown on_invalid policy {on_invalid!r}")
    store.begin_run()
    if files is None:
        records = record_ops.with_file_order(records)
    else:
        files = stage_file_list(store, files)
        records = records_of_files(records, files)
    batch = store.stage("batch", checked_batch(records, database, mode))
    if files is None:
        files = batch.select("log_file_path", F.col("file_date").alias("log_file_date")).distinct()

    quarantine = None
    blocking = None
    typed = batch.where("kept")
    if on_invalid == STOP:
        quarantine, blocking = validate_files(batch.select("log_file_path", "key_text.*", "record_no", "null", "cast", "audit"), files, store)
        files = files_before(files, blocking)
        typed = files_before(typed, blocking, "file_date")
    else:
        typed = valid_rows(typed.where(~F.col("cast")))
    inserted_log = merge_server_log(store, typed, batch_time)
    merge_events(store, typed.where("event"), batch_time)

    counts = inserted_log.groupBy("log_file_path").agg(F.count(F.lit(1)).alias("inserted_rows"))
    previous = ledger_ops.last_batch_id(store.ledger())
    status_mode = files_ops.COMPAT if mode == A.COMPAT else files_ops.STANDARD
    if once_per_run:
        logged = store.ledger().filter(F.col("batch_time_ist") == ledger_ops.batch_time_literal(batch_time))
        files = files.join(logged.select("log_file_path"), "log_file_path", "left_anti")
    entries = ledger_ops.ledger_entries(files, counts, previous, batch_time, batch_type, status_mode)
    entries = store.stage("ledger_entries", entries)
    store.append_ledger(entries)
    store.drop_staging()
    now = F.col("batch_time_ist") == ledger_ops.batch_time_literal(batch_time)
    ledger = store.ledger().where(F.col("batch_id") > previous)
    return LoadResult(ledger, store.log().where(now), store.audit().where(now), quarantine, blocking[1] if blocking else None, batch_time)


def incremental_load(
    store: HistoryStore,
    records: DataFrame,
    listing: DataFrame,
    batch_time: dt.datetime,
    batch_type: str = "AUTO",
    database: str = C.DEFAULT_DATABASE,
    mode: str = A.STANDARD,
) -> LoadResult:
    """The daily job: load every CSV log file dated after the ledger's COMPLETE watermark."""
    watermark = ledger_ops.completed_watermark(store.ledger())
    pending = files_ops.select_pending_files(files_ops.discover_log_files(listing), watermark)
    return load_files(store, records, pending, batch_time, batch_type, database, mode, STOP)


def backfill_load(
    store: HistoryStore,
    records: DataFrame,
    listing: DataFrame,
    start: dt.date,
    batch_time: dt.datetime,
    batch_type: str = "MANUAL",
    database: str = C.DEFAULT_DATABASE,
    mode: str = A.STANDARD,
) -> LoadResult:
    """Reload every CSV log file dated on or after ``start``, ignoring the watermark.

    Only keys the histories lack are inserted, so reloading loaded files is safe.
    """
    files = files_ops.files_from(files_ops.discover_log_files(listing), start)
    return load_files(store, records, files, batch_time, batch_type, database, mode, STOP)


def full_history_load(
    store: HistoryStore,
    records: DataFrame,
    listing: DataFrame,
    batch_time: dt.datetime,
    batch_type: str = "MANUAL",
    database: str = C.DEFAULT_DATABASE,
    mode: str = A.STANDARD,
) -> LoadResult:
    """Build the histories from every CSV log file as one batch, dropping invalid rows."""
    files = files_ops.discover_log_files(listing)
    return load_files(store, records, files, batch_time, batch_type, database, mode, SKIP_ROWS)


def rebuild_store(
    store: HistoryStore,
    records: DataFrame,
    listing: DataFrame,
    batch_time: dt.datetime,
    batch_type: str = "AUTO",
    database: str = C.DEFAULT_DATABASE,
) -> LoadResult:
    """Empty the store and run the daily load, for which every file on disk is then pending."""
    return incremental_load(store.reset(), records, listing, batch_time, batch_type, database)


def stage_clean_batch(store: HistoryStore, records: DataFrame, path: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Truncate-and-load the run's staging table with the clean rows of one file.

    The staging table then holds exactly that file's rows kept by the database
    filter, blanks cleaned; rows staged earlier in the run are gone.
    """
    one = records.filter(F.col("log_file_path") == F.lit(path))
    return store.stage("staged_file", record_ops.clean_records(one, database))


def validate_pending(
    store: HistoryStore,
    records: DataFrame,
    listing: DataFrame,
    database: str = C.DEFAULT_DATABASE,
    mode: str = A.STANDARD,
) -> tuple[DataFrame, str | None]:
    """Validate the files a run would load and write their bad records to the run's quarantine table.

    Returns the quarantined records (``log_file_path``, ``record_no``,
    ``reason``, ``blocking``) and the path of the first file in load order that
    would stop a load, or None.
    """
    watermark = ledger_ops.completed_watermark(store.ledger())
    pending = files_ops.select_pending_files(files_ops.discover_log_files(listing), watermark)
    store.begin_run()
    pending = stage_file_list(store, pending)
    flags = {n: c.alias(n) for n, c in quality.problem_flags(database, mode).items()}
    batch = records_of_files(records, pending).select(*quality.FILE_KEY, "record_no", *flags.values())
    bad, blocking = validate_files(store.stage("flags", batch), pending, store)
    store.drop_staging()
    return bad, (blocking[1] if blocking else None)
