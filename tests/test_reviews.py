"""Access and security reviews against plain versions; all names, statements and addresses are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from auditlake import schemas
from auditlake.operators import seal
from auditlake.plans import history_reports, record_reports
from auditlake.plans.history import HistoryStore
from tests.conftest import tables_dir
from tests.helpers import record, records_df

START = dt.datetime(2025, 3, 1)
AUDIT = """session_id string, session_line_num long, log_time_ist timestamp_ntz, class string, command string, object_name string,
           statement string, log_file_path string"""


def _audit(spark, rows):
    """Rows of (server, minute, class, command, object, statement); the place in the list is the line number."""
    full = [("s", i, START + dt.timedelta(minutes=m), c, k, o, s, f"/pgdata/{server}/log/x.csv") for i, (server, m, c, k, o, s) in enumerate(rows)]
    return spark.createDataFrame(full, AUDIT)


def _users(spark, names):
    return spark.createDataFrame([("s", i, n) for i, n in enumerate(names)], "session_id string, session_line_num long, user_name string")


def test_seal_names_every_kind_of_change(spark, scratch):
    t = dt.datetime(2025, 3, 1, 23, 59, 59, 999_999)
    columns = "session_id string, session_line_num long, log_time_ist timestamp_ntz, user_name string, hint string"
    rows = [(f"s{i % 7}", i, t + dt.timedelta(hours=i % 5), "u", None) for i in range(200)] + [(None, None, t, None, ""), ("twice", 1, t, "u", ""), ("twice", 1, t, "u", "")]
    seal.write_seal(spark.createDataFrame(rows, columns), f"{scratch}/seal")

    def check(changed):
        found = seal.check_seal(spark, f"{scratch}/seal", spark.createDataFrame(changed, columns).repartition(5))
        return sorted(((r.session_id or "", r.session_line_num or 0, r.change, r.log_date.day) for r in found.collect()))

    assert check(rows[::-1]) == []
    other = [list(r) for r in rows]
    other[1][4] = ""  # no longer null
    other[2][2] -= dt.timedelta(microseconds=1)
    other[5][2] += dt.timedelta(days=3)  # now in another day's part of the seal
    other[200][3] = "x"  # the row without a key
    swapped = other[10][3:] = ["v", None]
    other[17][3:] = swapped
    del other[202], other[3]
    assert check([tuple(r) for r in other] + [("new", 1, t, None, None)]) == [
        ("", 0, "changed", 1), ("new", 1, "added", 1), ("s1", 1, "changed", 2), ("s2", 2, "changed", other[2][2].day), ("s3", 3, "removed", 2),
        ("s3", 10, "changed", 1), ("s3", 17, "changed", 2), ("s5", 5, "changed", 4), ("twice", 1, "changed", 1)]


def test_published_view_shows_later_loads_to_other_sessions(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/store").init_tables()
    store.publish_view("published_trail")
    assert spark.newSession().table("published_trail").count() == 0
    log, audit = (spark.read.parquet(f"{tables_dir()}/{name}.parquet") for name in ("landed_log", "landed_audit"))
    store.append_log(log)
    store.append_audit(audit)
    shown, direct = spark.newSession().table("published_trail"), history_reports.audit_trail(spark, tables_dir())
    assert shown.columns == direct.columns
    assert sorted(map(str, shown.collect())) == sorted(map(str, direct.collect()))
    spark.sql("DROP VIEW published_trail")


def test_trail_from_records_fills_objects_and_reads_each_payload_once(spark, scratch):
    texts = {"COPY": "copy A.b from stdin", "TRUNCATE TABLE": "truncate table a.b", "DROP TABLE": "drop table if exists a.b", "DROP VIEW": "drop view a.b"}
    rows = [record("/l/postgresql_20250310.csv", i, session_line_num=str(i), message=f"AUDIT: SESSION,{i},1,WRITE,{c},,,{s},<none>,0") for i, (c, s) in enumerate(texts.items())]
    rows.append(record("/l/postgresql_20250310.csv", 9, session_line_num="9"))
    records_df(spark, rows).write.parquet(f"{scratch}/pg_log_record.parquet")
    trail = record_reports.audit_trail_from_records(spark, scratch)
    got = {r.command: (r.object_type, r.object_name) for r in trail.collect()}
    assert got == {"COPY": ("TABLE", "A.b"), "TRUNCATE TABLE": ("TABLE", "a.b"), "DROP TABLE": ("TABLE", "a.b"), "DROP VIEW": ("VIEW", "a.b"), None: (None, None)}
    assert trail._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
    assert trail.select(*schemas.KEY).distinct().count() == trail.agg(F.count("*")).first()[0]
