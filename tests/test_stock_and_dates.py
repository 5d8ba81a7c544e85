"""Site stock and latest transactions against plain Python; dated tables after empty reruns."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import pytest

from shipwise.config import ReportConfig
from shipwise.operators import decisions, docks, stock
from shipwise.sources import sinks
from shipwise.sources.tables import Warehouse
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_site_stock_adds_up_bins_with_a_capacity(spark, folder):
    wh, cfg = Warehouse(spark, data_dir(folder)), ReportConfig()
    want = defaultdict(int)
    for r in wh.inventory_summary.collect():
        if r.sku is not None and r.loc_max_units and r.location_type_id in cfg.site_location_types:
            want[r.sku] += r.quantity or 0
    got = {r[0]: sum(x or 0 for x in r[1:]) for r in stock.site_stock(wh, cfg).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_transaction_is_the_newest_by_known_staff(spark, folder):
    wh, cfg = Warehouse(spark, data_dir(folder)), ReportConfig()
    staff = {r.id for r in wh.administrators.collect()}
    newest = {}
    for r in wh.inventory_transaction.collect():
        if r.created_admin_id in staff:
            newest[r.inventory_work_queue_id] = max(newest.get(r.inventory_work_queue_id, 0), r.id)
    got = docks.latest_task_transaction(wh, cfg).collect()
    assert got and all(newest[r.task_id] == r.transaction_id for r in got)


def test_a_date_is_replaced_by_no_rows(spark, tmp_path):
    day, path = ReportConfig().as_of, str(tmp_path / "dated")
    rows = spark.range(3).selectExpr("id", "CAST(id AS STRING) AS name")
    sinks.write_dated(rows.limit(0), path, "day", day)
    assert sinks.read_dated(spark, path, "day", day).columns == ["id", "name"]
    sinks.write_dated(rows, path, "day", day)
    assert sinks.read_dated(spark, path, "day", day).count() == 3
    sinks.write_dated(rows.limit(0), path, "day", day)
    assert sinks.read_dated(spark, path, "day", day).count() == 0


def test_two_queues_on_one_warehouse_do_not_mix(spark):
    one = ReportConfig()
    other = replace(one, queue_id=41)
    shared = Warehouse(spark, data_dir("sf0.01"))
    for cfg in (one, other):
        fresh = Warehouse(spark, data_dir("sf0.01"))
        got = decisions.waiting_for_units(shared, cfg).collect()
        assert sorted(map(str, got)) == sorted(map(str, decisions.waiting_for_units(fresh, cfg).collect()))
