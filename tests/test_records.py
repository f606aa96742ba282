"""Database filter, blank cleaning, typing, first-seen collapse and record checks."""

from pyspark.sql import functions as F

from auditlake.functions import columns as C
from auditlake.operators import quality
from auditlake.operators import records as R
from tests.helpers import record, records_df

PATH = "/logs/postgresql_20250310.csv"


def test_database_filter_keeps_nulls_and_drops_blanks(spark):
    rows = [
        record(PATH, 1, database_name=None),
        record(PATH, 2, database_name=""),
        record(PATH, 3, database_name=" "),
        record(PATH, 4, database_name="otherdb"),
        record(PATH, 5, database_name=" AppDB "),
        record(PATH, 6, database_name="appdb"),
    ]
    kept = R.filter_database(records_df(spark, rows), "appdb").orderBy("record_no").collect()
    assert [(r.record_no, r.database_name) for r in kept] == [(1, None), (5, " AppDB "), (6, "appdb")]


def test_blank_cleaning_keeps_tabs_and_padding(spark):
    rows = [record(PATH, 1, hint="  "), record(PATH, 2, hint="\t"), record(PATH, 3, hint=" x "), record(PATH, 4, hint="")]
    out = R.clean_records(records_df(spark, rows)).orderBy("record_no").collect()
    assert [r.hint for r in out] == [None, "\t", " x ", None]


def test_typing_and_session_age(spark):
    rows = [
        record(
            PATH,
            1,
            log_time_ist="2025-03-11 09:00:01.500 IST",
            session_start_time_ist="2025-03-10 09:00:00 IST",
            query_id="-9223372036854775808",
        )
    ]
    typed = R.with_typed_fields(records_df(spark, rows), flag="corrupt")
    r = typed.select(
        "corrupt", "query_id", F.timestamp_diff("MILLISECOND", "session_start_time_ist", "log_time_ist").alias("ms")
    ).first()
    assert r.corrupt is False and r.query_id == -(2**63) and r.ms == 86_401_500


def test_uncastable_values_are_flagged(spark):
    rows = [
        record(PATH, 1, process_id="abc"),
        record(PATH, 2, log_time_ist="2025-13-40 10:00:00 IST"),
        record(PATH, 3, query_pos=""),
        record(PATH, 4, log_time_ist="2025-03-10 10:00:00"),
        record(PATH, 5),
    ]
    bad = {r.record_no: r.bad_fields for r in quality.malformed_records(records_df(spark, rows)).collect()}
    assert bad == {1: ["process_id"], 2: ["log_time_ist"], 3: ["query_pos"], 4: ["log_time_ist"]}


def test_null_violations_before_and_after_cleaning(spark):
    rows = [
        record(PATH, 1, message=" "),
        record(PATH, 2, message=" ", database_name="otherdb"),
        record(PATH, 3, session_id=None, location=None),
        record(PATH, 4),
    ]
    out = {r.record_no: r.missing for r in quality.null_violations(records_df(spark, rows)).collect()}
    assert out == {1: ["message"], 3: ["session_id", "location"]}


def test_duplicate_keys_are_per_file_and_all_databases(spark):
    rows = [
        record(PATH, 1, database_name="otherdb"),
        record(PATH, 2, database_name="otherdb"),
        record("/logs/postgresql_20250311.csv", 1),
    ]
    out = quality.duplicate_keys(records_df(spark, rows)).collect()
    assert [(r.log_file_path, r.occurrences) for r in out] == [(PATH, 2)]


def test_first_seen_takes_earliest_file_and_counts_copies(spark):
    rows = [
        record("/logs/postgresql_20250312.csv", 1, message="late copy"),
        record("/logs/archive/postgresql_20250310.csv", 7, message="archive copy"),
        record("/logs/postgresql_20250310.csv", 3, message="original"),
        record("/logs/postgresql_20250311.csv", 2, session_line_num="2"),
    ]
    df = R.with_file_order(R.with_typed_fields(records_df(spark, rows)))
    out = {(r.session_id, r.session_line_num): r for r in R.first_seen(df, count_as="copies").collect()}
    first = out[("67ce9f57.3e9", 1)]
    assert (first.log_file_path, first.message, first.copies) == ("/logs/archive/postgresql_20250310.csv", "archive copy", 3)
    assert out[("67ce9f57.3e9", 2)].copies == 1


def test_first_seen_matches_brute_force_on_repeated_keys(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(300):
        day = rnd.randint(10, 14)
        path = f"/logs/{rnd.choice(['a', 'b'])}/postgresql_202503{day}.csv"
        rows.append(record(path, i + 1, session_line_num=str(rnd.randint(1, 40)), message=f"m{i}"))
    df = R.with_file_order(R.with_typed_fields(records_df(spark, rows)))
    got = {(r.session_line_num): (r.log_file_path, r.record_no) for r in R.first_seen(df).collect()}
    expected = {}
    for r in sorted(rows, key=lambda r: (r["log_file_path"].split("_")[-1], r["log_file_path"], r["record_no"])):
        expected.setdefault(int(r["session_line_num"]), (r["log_file_path"], r["record_no"]))
    assert got == expected


def test_conflicting_replays(spark):
    rows = [
        record("/logs/postgresql_20250310.csv", 1),
        record("/logs/archive/postgresql_20250310.csv", 1),
        record("/logs/postgresql_20250310.csv", 2, session_line_num="2", hint=None),
        record("/logs/postgresql_20250311.csv", 2, session_line_num="2", hint="changed"),
    ]
    out = quality.conflicting_replays(records_df(spark, rows)).collect()
    assert [(r.session_line_num, r.versions, r.files) for r in out] == [("2", 2, 2)]


def test_blank_process_id_counts_as_missing(spark):
    rows = [record("/l/postgresql_20250310.csv", 1, process_id=""), record("/l/postgresql_20250310.csv", 2, session_line_num="2")]
    got = quality.null_violations(records_df(spark, rows), "appdb").collect()
    assert [(r.record_no, r.missing) for r in got] == [(1, ["process_id"])]
    reasons = quality.reasons(quality.record_problems(records_df(spark, rows), "appdb")).collect()
    assert [(r.record_no, r.reason) for r in reasons if "null" in r.reason] == [(1, "null,cast")]


def test_problems_per_file_count_each_reason_and_name_the_first_bad_file(spark):
    day1, day2, day3 = (f"/l/postgresql_2024010{d}.csv" for d in (1, 2, 3))
    rows = [
        record(day2, 1, process_id="x", location=" "),
        record(day2, 2, session_line_num="2", message="AUDIT: SESSION,1,1,WRITE"),
        record(day2, 3, session_line_num=None),
        record(day2, 4, session_line_num=None),
        record(day3, 1, query_id=None),
        record(day3, 2, session_line_num="2", database_name="other", location=""),
    ]
    files = records_df(spark, [record(p, 1) for p in (day1, day2, day3)]).select("log_file_path", C.file_date().alias("log_file_date"))
    found = quality.problems_per_file(quality.record_problems(records_df(spark, rows)), files).drop("log_file_date")
    assert sorted(map(tuple, found.collect())) == [
        (day1, 0, 0, 0, 0, 0, False),
        (day2, 3, 1, 2, 1, 4, True),
        (day3, 1, 0, 0, 0, 1, False),
    ]


def test_a_record_with_several_problems_names_all_of_them(spark):
    rows = [record("/l/postgresql_20240101.csv", n, process_id="", message="AUDIT: SESSION,x") for n in (1, 2)]
    found = quality.reasons(quality.record_problems(records_df(spark, rows))).collect()
    assert [(r.record_no, r.reason) for r in sorted(found)] == [(1, "null,cast,duplicate,audit"), (2, "null,cast,duplicate,audit")]
