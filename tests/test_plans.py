"""Plan shape: filters reach the Parquet scan, only needed columns are read, no Python runs per row."""

import pytest

from auditlake.plans import history_reports, record_reports
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        history_reports.audit_trail,
        history_reports.session_summary,
        history_reports.object_change_history,
        history_reports.statement_parameters,
        record_reports.parse_audit_events,
        record_reports.audit_trail_from_records,
        record_reports.malformed_records,
    ],
)
def test_no_python_in_plan(spark, fn):
    plan = _plan(fn(spark, tables_dir()))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert node not in plan


def test_class_filter_and_columns_reach_the_audit_scan(spark):
    plan = _plan(history_reports.role_change_log(spark, tables_dir()))
    assert "PushedFilters: [IsNotNull(class), EqualTo(class,ROLE)" in plan
    audit_scan = [line for line in plan.splitlines() if "landed_audit" in line][0]
    assert "batch_time_ist" not in audit_scan and "parameters" not in audit_scan


def test_watermark_is_a_literal_filter(spark):
    from auditlake.plans import file_reports

    plan = _plan(file_reports.pending_log_files(spark, tables_dir()))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "2025-03-14 AS watermark" in plan
