"""Reports checked against brute-force computations on small inputs."""

import csv
import datetime as dt
import io
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from auditlake.operators import reports as R
from auditlake.plans import history_reports
from tests.conftest import tables_dir


def test_statement_parameters_match_python_csv(spark):
    params = ["7,42", '"a,b",c', '"say ""hi""", x ', ",,", "single", '""', "<not logged>", None]
    rows = [("s", i, p) for i, p in enumerate(params)]
    audit = spark.createDataFrame(rows, "session_id string, session_line_num long, parameters string")
    got = {}
    for r in R.statement_parameters(audit).collect():
        got.setdefault(r.session_line_num, []).append((r.position, r.value))
    for i, p in enumerate(params):
        if p is None or p == "<not logged>":
            assert i not in got
            continue
        expected = next(csv.reader(io.StringIO(p)))
        assert [v for _, v in sorted(got[i])] == expected
        assert [pos for pos, _ in sorted(got[i])] == list(range(1, len(expected) + 1))


def test_global_sequence_matches_a_single_window(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), f"s{rnd.randint(0, 9)}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "t int, sid string, line int")
    order = [F.col("t"), F.col("sid"), F.col("line")]
    got = {(r.t, r.sid, r.line): r.seq for r in R.global_sequence(df, F.col("t"), order).collect()}
    ref = {(r.t, r.sid, r.line): r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == ref


def test_global_sequence_has_no_gaps_on_many_rows(spark):
    rows = spark.range(0, 400_000, 1, 8).withColumn("t", F.xxhash64("id") % 5_000)
    numbered = R.global_sequence(rows, F.floor(F.col("t") / 100), [F.col("t"), F.col("id")])
    found = numbered.withColumn("before", F.lag(F.struct("t", "id")).over(Window.partitionBy(F.floor(F.col("t") / 100)).orderBy("seq")))
    wrong = F.count_if(F.col("before") > F.struct("t", "id"))
    got = found.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq"), wrong).first()
    assert tuple(got) == (400_000, 1, 400_000, 0)


def test_statement_parameters_with_very_many_quoted_values(spark):
    audit = spark.createDataFrame([("s", 1, ",".join(['"a,b"'] * 100_000))], "session_id string, session_line_num long, parameters string")
    got = R.statement_parameters(audit).agg(F.count("*"), F.max("position"), F.min("value"), F.max("value")).first()
    assert tuple(got) == (100_000, 100_000, "a,b", "a,b")


def test_quantiles_within_rank_tolerance(spark):
    log = spark.read.parquet(f"{tables_dir('sf0.01')}/landed_log.parquet")
    got = {r.user_name: r for r in R.session_age_quantiles(log).collect()}
    values = {}
    for r in log.select("user_name", "duration_ms").collect():
        values.setdefault(r.user_name, []).append(r.duration_ms)
    for user, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[user].rows == n
        for q, v in ((0.5, got[user].p50), (0.9, got[user].p90), (0.99, got[user].p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_distinct_objects_close_to_exact(spark):
    d = tables_dir("sf0.01")
    approx = {(r.user_name, r.day): r.objects for r in history_reports.approx_distinct_objects_per_user(spark, d).collect()}
    log = spark.read.parquet(f"{d}/landed_log.parquet")
    audit = spark.read.parquet(f"{d}/landed_audit.parquet").filter("object_name IS NOT NULL")
    exact = (
        audit.join(log.select("session_id", "session_line_num", "user_name", F.to_date("log_time_ist").alias("day")), ["session_id", "session_line_num"])
        .groupBy("user_name", "day")
        .agg(F.count_distinct("object_name").alias("n"))
    )
    ex = {(r.user_name, r.day): r.n for r in exact.collect()}
    assert set(approx) == set(ex)
    close = sum(1 for k in ex if abs(approx[k] - ex[k]) <= 0.05 * ex[k])
    assert close >= 0.95 * len(ex)
    assert all(approx[k] <= 1.1 * ex[k] + 1 for k in ex)


def test_anomaly_score_flags_a_spike(spark):
    rows = []
    line = 0
    for day in range(1, 11):
        n = 40 if day == 7 else 4
        for i in range(n):
            line += 1
            rows.append(("s1", line, "bob", dt.datetime(2025, 3, day, 10, 0, i), "LOG"))
    log = spark.createDataFrame(rows, "session_id string, session_line_num long, user_name string, log_time_ist timestamp_ntz, error_severity string")
    audit = spark.createDataFrame(
        [(s, ln, "WRITE", "t.a", 1) for s, ln, _, _, _ in rows],
        "session_id string, session_line_num long, class string, object_name string, row_count int",
    )
    out = {r.day.day: r for r in R.user_activity_anomalies(log, audit).collect()}
    assert out[7].anomalous and not any(out[d].anomalous for d in out if d != 7)
