"""Past days of the queue are replayed one by one."""

from __future__ import annotations

from datetime import timedelta

from shipwise.operators import history
from tests.builders import AS_OF, base_rows, build
from tests.test_report_cases import CFG


def test_replayed_days_are_stored_and_leave_no_joins(spark):
    days = history.queue_as_it_stood(build(spark, base_rows()), CFG, [AS_OF - timedelta(days=1), AS_OF])
    assert "Join" not in days._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.snapshot_date for r in days.collect()) == [(AS_OF - timedelta(days=1)).date(), AS_OF.date()]
