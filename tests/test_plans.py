"""Shape of the physical plans: no Cartesian products, no Python in the report, pushed filters."""

from __future__ import annotations

from shipwise.plans import report_jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_cartesian_or_python(spark):
    plan = _plan(report_jobs.fulfilment_report_frame(spark, data_dir("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(report_jobs.pending_shipments(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(work_type_id), EqualTo(work_type_id,38)" in plan
    flags_scan = [line for line in plan.splitlines() if "exporting_flags" in line][0]
    assert "flagged_at" not in flags_scan


def test_rerun_replaces_the_report_date(spark, tmp_path):
    out = str(tmp_path / "report")
    first = report_jobs.fulfilment_report(spark, data_dir("sf0.001"), out=out).count()
    second = report_jobs.fulfilment_report(spark, data_dir("sf0.001"), out=out).count()
    assert first == second > 0


def test_snapshot_history_matches_each_days_report(spark, tmp_path):
    from datetime import datetime

    hist = report_jobs.report_snapshot_history(spark, data_dir("sf0.001"), days=3, out=str(tmp_path / "h"))
    counts = {r.snapshot_date.isoformat(): r["count"] for r in hist.groupBy("snapshot_date").count().collect()}
    for day in ("2025-10-30", "2025-10-31", "2025-11-01"):
        expected = report_jobs.fulfilment_report_frame(spark, data_dir("sf0.001"), as_of=datetime.fromisoformat(day)).count()
        assert counts.get(day, 0) == expected
