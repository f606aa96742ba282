"""Daily sketches: updates of changed days only, and merged answers close to exact ones."""

import datetime as dt

from pyspark.sql import functions as F

from auditlake.operators import sketches

LOG = "session_id string, session_line_num long, log_date date, user_name string, duration_ms long"
AUDIT = "session_id string, session_line_num long, log_date date, object_name string"
FIRST = dt.date(2025, 3, 1)


def _histories(spark, n_days, lines=400):
    """Made-up days on which ana touches 300 objects, most of them every day, and ben has no session age."""
    log, audit = [], []
    for day in range(n_days):
        date = FIRST + dt.timedelta(days=day)
        for line in range(lines):
            log.append((f"s{day}", line, date, "ana", 1000 * day + line))
            audit.append((f"s{day}", line, date, f"app.t{(line + 10 * day) % 300}"))
        log += [(f"b{day}", 1, date, "ben", None), (f"n{day}", 1, date, None, 5)]
    return spark.createDataFrame(log, LOG), spark.createDataFrame(audit, AUDIT)


def _answers(spark, location, *days):
    return {r.user_name: r for r in sketches.activity_between(spark, location, *days).collect()}


def test_merged_sketches_come_close_to_exact_answers(spark, scratch):
    location = f"{scratch}/sketches"
    log, audit = _histories(spark, 4)
    assert len(sketches.update_sketches(log, audit, location)) == 4
    found = _answers(spark, location)
    ana, ben = found["ana"], found["ben"]
    assert (ana.days, ana.lines) == (4, 1600) and abs(ana.objects - 300) <= 15
    ages = sorted(1000 * day + line for day in range(4) for line in range(400))
    for name, rank in sketches.QUANTILES.items():
        below = sum(age <= ana[name] for age in ages) / len(ages)
        assert abs(below - rank) < 0.04
    assert (ben.days, ben.lines, ben.objects, ben.p50) == (4, 4, 0, None)
    assert (found[None].lines, found[None].p99) == (4, 5)
    assert _answers(spark, location, FIRST, FIRST)["ana"].lines == 400
    assert _answers(spark, location, FIRST + dt.timedelta(days=2))["ana"].days == 2


def test_updates_sketch_changed_days_only(spark, scratch):
    location = f"{scratch}/sketches"
    log, audit = _histories(spark, 3)
    day = [FIRST + dt.timedelta(days=n) for n in range(3)]
    late = (F.col("log_date") == F.lit(day[1])) & (F.col("session_line_num") > 100)
    earlier = F.col("log_date") < F.lit(day[2])
    # The first load stopped before it wrote all audit events of the second day.
    assert sketches.update_sketches(log.where(earlier), audit.where(earlier & ~late), location) == day[:2]
    assert sketches.update_sketches(log, audit, location) == day[1:]
    assert sketches.update_sketches(log, audit, location) == []
    assert _answers(spark, location)["ana"].lines == 1200
    assert abs(_answers(spark, location, day[1], day[1])["ana"].objects - 300) <= 15
    # A day that leaves the history no longer counts, and returns with it.
    rest = F.col("log_date") != F.lit(day[0])
    assert sketches.update_sketches(log.where(rest), audit.where(rest), location) == day[:1]
    assert _answers(spark, location)["ana"].days == 2
    assert sketches.update_sketches(log, audit, location) == day[:1]
    assert _answers(spark, location)["ana"].lines == 1200


def test_empty_histories(spark, scratch):
    log, audit = (df.limit(0) for df in _histories(spark, 1, 1))
    assert sketches.update_sketches(log, audit, f"{scratch}/sketches") == []
    assert _answers(spark, f"{scratch}/sketches") == {}
