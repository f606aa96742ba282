"""Load runs: first load, reload, growth of an open file, repeated keys, crashes, bad files, empty files."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from auditlake.functions import columns as C
from auditlake.operators import files as files_ops
from auditlake.plans import load as L
from auditlake.plans import repair
from auditlake.plans.history import HistoryStore
from tests.helpers import record, records_df

D1, D2, D3, D4, D5 = (dt.date(2024, 1, d) for d in range(1, 6))


def _path(d, folder="/logs"):
    return f"{folder}/postgresql_{d:%Y%m%d}.csv"


def _listing(spark, paths):
    return spark.createDataFrame([(p, "h", 1) for p in paths], "log_file_path string, host_name string, size_bytes long")


def _rows(path, start, n, day, audit=False):
    out = []
    for i in range(n):
        msg = f"AUDIT: SESSION,{start + i},1,WRITE,DELETE,TABLE,s.t,DELETE FROM s.t,<none>,1" if audit else "connection authorized"
        out.append(
            record(
                path,
                i + 1,
                session_line_num=str(start + i),
                message=msg,
                log_time_ist=f"{day:%Y-%m-%d} 10:00:{i:02d}.000 IST",
                session_start_time_ist=f"{day:%Y-%m-%d} 09:00:00 IST",
            )
        )
    return out


@pytest.fixture()
def store(spark, scratch):
    return HistoryStore(spark, f"{scratch}/store-{uuid.uuid4().hex}").init_tables()


def _run(spark, store, rows, paths, day, mode="standard", hour=5):
    at = dt.datetime.combine(day, dt.time(hour, 0))
    res = L.incremental_load(store, records_df(spark, rows), _listing(spark, paths), at, "AUTO", "appdb", mode)
    return [(r.log_file_path, r.inserted_rows, r.batch_status, r.batch_id) for r in res.ledger.orderBy("batch_id").collect()], res


def test_first_load_reload_and_growth(spark, store):
    d1, d2 = _rows(_path(D1), 1, 3, D1), _rows(_path(D2), 10, 2, D2)
    ledger, _ = _run(spark, store, d1 + d2, [_path(D1), _path(D2)], D2)
    assert ledger == [(_path(D1), 3, "COMPLETE", 1), (_path(D2), 2, "ON-GOING", 2)]
    lineage = sorted(r.batch_time_ist for r in store.log().collect())
    assert sorted(r.session_line_num for r in store.audit_trail().collect()) == [1, 2, 3, 10, 11]

    ledger, _ = _run(spark, store, d1 + d2, [_path(D1), _path(D2)], D2)
    assert [(p, n, s) for p, n, s, _ in ledger] == [(_path(D2), 0, "ON-GOING")]
    assert sorted(r.batch_time_ist for r in store.log().collect()) == lineage

    grown = d2 + _rows(_path(D2), 20, 1, D2)
    grown[-1]["record_no"] = 3
    ledger, _ = _run(spark, store, d1 + grown, [_path(D1), _path(D2)], D3)
    assert [(p, n, s) for p, n, s, _ in ledger] == [(_path(D2), 1, "COMPLETE")]

    ledger, res = _run(spark, store, d1 + grown, [_path(D1), _path(D2)], D3, hour=6)
    assert ledger == [] and res.report(store).count() == 0
    assert store.log().count() == 6


def test_repeated_key_keeps_earliest_file(spark, store):
    d3 = _rows(_path(D3), 50, 1, D3)
    d4 = _rows(_path(D4), 50, 1, D4)
    d4[0]["message"] = "later content"
    ledger, _ = _run(spark, store, d3 + d4, [_path(D3), _path(D4)], D5)
    assert [(p, n) for p, n, _, _ in ledger] == [(_path(D3), 1), (_path(D4), 0)]
    assert store.log().first().message == "connection authorized"


def test_crash_after_log_merge_is_repaired(spark, store):
    rows = _rows(_path(D1), 1, 3, D1, audit=True)
    listing = _listing(spark, [_path(D1)])
    at = dt.datetime(2024, 1, 2, 5)
    batch = L.records_of_files(records_df(spark, rows), spark.createDataFrame([(_path(D1), D1)], "log_file_path string, log_file_date date"))
    L.merge_server_log(store, L.clean_typed(batch, "appdb"), at)
    assert store.log().count() == 3 and store.audit().count() == 0
    res = L.incremental_load(store, records_df(spark, rows), listing, at)
    assert [(r.inserted_rows, r.batch_status) for r in res.ledger.collect()] == [(0, "COMPLETE")]
    assert store.log().count() == 3 and store.audit().count() == 3


def test_bad_file_stops_the_run_keeping_earlier_files(spark, store):
    good1 = _rows(_path(D1), 1, 3, D1)
    bad = _rows(_path(D2), 10, 2, D2)
    bad[1]["message"] = "AUDIT: SESSION,12,1,WRITE,DELETE,TABLE,shop.carts,DELETE FROM shop.carts,<none>"
    good3 = _rows(_path(D3), 20, 1, D3)
    ledger, res = _run(spark, store, good1 + bad + good3, [_path(D1), _path(D2), _path(D3)], D4)
    assert [(p, n) for p, n, _, _ in ledger] == [(_path(D1), 3)]
    assert res.blocked_file == _path(D2)
    quarantined = [(r.log_file_path, r.record_no, r.reason, r.blocking) for r in res.quarantine.collect()]
    assert quarantined == [(_path(D2), 2, "audit", True)]
    assert store.log().count() == 3


def test_empty_file_gets_a_ledger_row(spark, store):
    rows = _rows(_path(D1, "/other"), 1, 1, D1)
    ledger, _ = _run(spark, store, rows, [_path(D1), _path(D1, "/other")], D2)
    assert sorted((p, n) for p, n, _, _ in ledger) == [(_path(D1), 0), (_path(D1, "/other"), 1)]


def test_file_dated_before_watermark_is_skipped(spark, store):
    _run(spark, store, _rows(_path(D1), 1, 1, D1), [_path(D1)], D2)
    late = _path(D1, "/late")
    ledger, _ = _run(spark, store, _rows(_path(D1), 1, 1, D1) + _rows(late, 5, 1, D1), [_path(D1), late], D3)
    assert ledger == []


def test_future_file_status_by_mode(spark, scratch):
    for mode, status in (("standard", "ON-GOING"), ("compat", "COMPLETE")):
        st = HistoryStore(spark, f"{scratch}/{mode}").init_tables()
        future = _path(dt.date(2024, 1, 9))
        ledger, _ = _run(spark, st, _rows(future, 1, 1, dt.date(2024, 1, 9)), [future], D3, mode)
        assert [(n, s) for _, n, s, _ in ledger] == [(1, status)]


def test_full_history_load_drops_invalid_rows(spark, store):
    rows = _rows(_path(D1), 1, 3, D1)
    rows[1]["process_id"] = "abc"
    rows[2]["location"] = None
    res = L.full_history_load(store, records_df(spark, rows), _listing(spark, [_path(D1)]), dt.datetime(2024, 1, 5))
    assert store.log().count() == 1
    assert [r.inserted_rows for r in res.ledger.collect()] == [1]
    assert F is not None


def test_pruned_probe_still_skips_replayed_keys(spark, store):
    d1 = _rows(_path(D1), 1, 2, D1)
    _run(spark, store, d1, [_path(D1)], D2)
    replay = [dict(r, log_file_path=_path(D3)) for r in d1]
    files = spark.createDataFrame([(_path(D3), D3)], "log_file_path string, log_file_date date")
    res = L.load_files(store, records_df(spark, replay), files, dt.datetime(2024, 1, 4, 5))
    assert [r.inserted_rows for r in res.ledger.collect()] == [0]
    plan = L.unseen(store.log().drop("log_date"), store.log())._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(session_id," in plan and "LessThanOrEqual(session_id," in plan


def test_keys_are_not_looked_up_in_an_empty_history(spark, store):
    rows = _rows(_path(D1), 1, 3, D1) + _rows(_path(D2), 3, 2, D2)
    files = spark.createDataFrame([(_path(D1), D1), (_path(D2), D2)], "log_file_path string, log_file_date date")
    typed = store.stage("typed", L.clean_typed(L.records_of_files(records_df(spark, rows), files), "appdb"))
    new = L.new_places(typed, store.log())
    assert "Join" not in new._jdf.queryExecution().executedPlan().toString()
    chosen = typed.join(new, L.ROW).select("session_line_num", "file_date")
    assert sorted(map(tuple, chosen.collect())) == [(1, D1), (2, D1), (3, D1), (4, D2)]
    L.merge_server_log(store, typed.where(F.col("session_line_num") < 3), dt.datetime(2024, 1, 2, 5))
    assert L.new_places(typed, store.log()).count() == 2


def test_audit_merge_takes_events_whose_log_row_lacks_a_field(spark, store):
    rows = _rows(_path(D1), 1, 2, D1, audit=True)
    rows[0]["location"] = None
    batch = L.records_of_files(records_df(spark, rows), spark.createDataFrame([(_path(D1), D1)], "log_file_path string, log_file_date date"))
    inserted = L.merge_audit_log(store, L.clean_typed(batch, "appdb"), dt.datetime(2024, 1, 2, 5))
    assert sorted(r.session_line_num for r in inserted.collect()) == [1, 2]


def test_insert_only_is_the_same_for_large_batches(spark, monkeypatch):
    keys = "session_id string, session_line_num long"
    source, target = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], keys), spark.createDataFrame([("a", 2)], keys)
    small = sorted(map(tuple, L.insert_only(source, target).collect()))
    monkeypatch.setattr(L, "BROADCAST_KEY_LIMIT", 0)
    assert sorted(map(tuple, L.insert_only(source, target).collect())) == small == [("a", 1), ("b", 1)]


def test_a_load_writes_few_files_a_day_and_leaves_no_raw_copies(spark, store):
    rows = _rows(_path(D1), 1, 50, D1)
    _run(spark, store, rows, [_path(D1)], D2)
    days = store.log().selectExpr("log_date", "_metadata.file_name f").groupBy("log_date").agg(F.count_distinct("f").alias("n"))
    assert [r.n for r in days.collect()] == [1]
    assert os.listdir(f"{store.location}/_staging") == []


def test_staging_holds_only_the_file_staged_last(spark, store):
    rows = _rows(_path(D1), 1, 3, D1) + _rows(_path(D2), 10, 2, D2)
    for path in (_path(D1), _path(D2)):
        staged = L.stage_clean_batch(store, records_df(spark, rows), path)
    assert {(r.log_file_path, r.session_line_num) for r in staged.collect()} == {(_path(D2), "10"), (_path(D2), "11")}


def test_rebuild_starts_anew_and_can_be_repeated(spark, store):
    _run(spark, store, _rows(_path(D5), 90, 2, D5), [_path(D5)], dt.date(2024, 1, 6))
    rows, at = _rows(_path(D1), 1, 3, D1, audit=True), dt.datetime(2024, 1, 7, 5)
    for _ in range(2):
        L.rebuild_store(store, records_df(spark, rows), _listing(spark, [_path(D1)]), at)
        trail = store.create_view("rebuilt_trail").orderBy("session_line_num").collect()
        assert [(r.session_line_num, r.command, r.batch_time_ist) for r in trail] == [(n, "DELETE", at) for n in (1, 2, 3)]
        assert [r.batch_id for r in store.ledger().collect()] == [1]
    assert HistoryStore(spark, store.location).log().count() == 3


def test_repair_reads_messages_anew_and_loses_nothing(spark, store):
    rows = _rows(_path(D1), 1, 4, D1, audit=True)
    rows[3]["message"] = "connection authorized"
    _run(spark, store, rows, [_path(D1)], D2)
    stored = store.audit().drop("log_date")
    one, two = stored.where("session_line_num = 1"), stored.where("session_line_num = 2")
    only_stored = two.withColumn("session_line_num", F.lit(4).cast("long"))
    store.replace("landed_audit", one.unionByName(two.withColumn("statement", F.lit("cut off"))).unionByName(only_stored))
    changes = [(r.session_line_num, r.change) for r in repair.repair_audit_history(store).orderBy("session_line_num").collect()]
    assert changes == [(1, "same"), (2, "changed"), (3, "added"), (4, "kept")]
    again = {r.session_line_num: r.change for r in repair.repair_audit_history(store).collect()}
    assert again == {1: "same", 2: "same", 3: "same", 4: "kept"}
    assert {r.statement for r in store.audit().collect()} == {"DELETE FROM s.t"}


def test_name_patterns_are_not_tried_on_each_record(spark, store):
    files = files_ops.discover_log_files(_listing(spark, [_path(D1)]))
    chosen = L.records_of_files(records_df(spark, _rows(_path(D1), 1, 2, D1)), L.stage_file_list(store, files))
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert chosen.count() == 2 and "RLIKE" not in plan and "regexp" not in plan


def test_numbered_rows_are_exact_for_many_rows_with_and_without_broadcast(spark, store, monkeypatch):
    rows = store.stage("rows", spark.range(0, 100_000, 1, 3).select("id", F.monotonically_increasing_id().alias(L.ROW)))
    wanted = rows.where("id % 7 = 3 or id between 32760 and 32775").select(L.ROW)
    expected = [i for i in range(100_000) if i % 7 == 3 or 32760 <= i <= 32775]
    for limit in (L.BROADCAST_BITMAP_LIMIT, 0):
        monkeypatch.setattr(L, "BROADCAST_BITMAP_LIMIT", limit)
        found = L.numbered_rows(store, f"chosen_{limit}", rows, wanted)
        assert found.columns == ["id", L.ROW] and sorted(r.id for r in found.collect()) == expected


def test_file_names_are_found_without_patterns(spark):
    paths = spark.createDataFrame([("/a/b/x.csv",), ("x.csv",), ("/a/",), ("",), (None,)], "path string")
    names = paths.select(C.file_name("path").alias("name"))
    assert [r["name"] for r in names.collect()] == ["x.csv", "x.csv", "", "", None]
    assert "regexp" not in names._jdf.queryExecution().analyzed().toString()


def test_a_merge_does_not_shuffle_messages_to_find_new_rows(spark, store, monkeypatch):
    monkeypatch.setattr(L, "BROADCAST_KEY_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        typed = store.stage("typed", L.clean_typed(records_df(spark, _rows(_path(D1), 1, 5, D1)).withColumn("file_date", F.lit(D1)), "appdb"))
        inserted = L.merge_server_log(store, typed, dt.datetime(2024, 1, 2, 5))
        plan = inserted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert inserted.count() == store.log().count() == 5
    assert "Exchange hashpartitioning" not in plan and "Sort" not in plan


def test_a_load_parses_events_once_with_the_batch(spark, store, monkeypatch):
    staged, stage = [], HistoryStore.stage
    monkeypatch.setattr(HistoryStore, "stage", lambda self, name, df: staged.append(name) or stage(self, name, df))
    rows = _rows(_path(D1), 1, 4, D1, audit=True)
    rows[0]["message"] = 'AUDIT: SESSION,1,1,DDL,DROP TABLE,,,"DROP TABLE s.t, s.""u""",<none>,0'
    rows[1]["message"] = "connection authorized"
    rows[2] |= {"database_name": "other", "message": "AUDIT: SESSION,unreadable"}
    ledger, res = _run(spark, store, rows, [_path(D1)], D2)
    assert "batch" in staged and "audit_events" not in staged
    assert [n for _, n, _, _ in ledger] == [3] and res.quarantine.count() == 0
    events = store.audit().orderBy("session_line_num").collect()
    assert [(r.session_line_num, r.object_type, r.object_name, r.statement) for r in events] == [
        (1, "TABLE", "s.t", 'DROP TABLE s.t, s."u"'), (4, "TABLE", "s.t", "DELETE FROM s.t")]


def test_the_trail_joins_without_messages(store):
    plan = store.audit_trail()._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert "error_message" in plan.left().output().mkString() and " message#" not in plan.left().output().mkString(" ", " ", "")


def test_adopted_histories_are_not_shuffled(spark, store):
    _run(spark, store, _rows(_path(D1), 1, 6, D1), [_path(D1)], D2)
    log = spark.createDataFrame(store.log().drop("log_date").collect(), store.log().drop("log_date").schema).repartition(3)
    copy = HistoryStore(spark, f"{store.location}-copy").adopt(log=log)
    assert copy.log().count() == 6 and len(copy.log().inputFiles()) == 3
