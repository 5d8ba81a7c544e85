"""Worked cases of the report's rules, on warehouses built row by row (made-up rows)."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from shipwise.config import ReportConfig
from shipwise.operators import coverage, docks, report, shipments, stock
from tests.builders import AS_OF, SHIPMENT, SKU, base_rows, build, moving_stock_rows

CFG = ReportConfig(as_of=AS_OF)


def _report(spark, rows):
    return report.fulfilment_report(build(spark, rows), CFG).collect()


def test_base_case_gives_one_row(spark):
    out = _report(spark, base_rows())
    assert len(out) == 1
    r = out[0]
    assert (r.shipment_id, r.sku, r.sku_units_in_shipment, r.total_skus_in_shipment) == (SHIPMENT, SKU, 2, 1)
    assert r.expected_delivery_date == "10/25/25" and r.authorized_date == "10/20/25"
    assert r.all_reno_skus == "Yes" and r.is_gift == "No"
    assert r.description is None  # no stock row: the eleven stock columns are NULL


def test_requeued_shipment_appears_twice(spark):
    rows = base_rows()
    rows["exporting_shipments"] = [
        dict(shipment_id=SHIPMENT, requeue=1, requeue_processed=0, attempted_at=datetime(2025, 10, 22)),
        dict(shipment_id=SHIPMENT, requeue=1, requeue_processed=0, attempted_at=datetime(2025, 10, 23)),
    ]
    assert len(_report(spark, rows)) == 2


def test_time_text_prints_month_for_minutes(spark):
    rows = base_rows()
    rows["shipment"][0]["authorized"] = datetime(2025, 3, 9, 15, 47, 8)
    r = shipments.shipment_authorized_clock(build(spark, rows), CFG).collect()[0]
    assert (r.authorized_date, r.authorized_time) == ("03/09/25", "03:03:08 PM")
    rows["shipment"][0]["authorized"] = datetime(2025, 10, 3, 0, 5, 9)
    r = shipments.shipment_authorized_clock(build(spark, rows), CFG).collect()[0]
    assert r.authorized_time == "12:10:09 AM"


def test_age_rounds_half_away_from_zero(spark):
    rows = base_rows()
    rows["shipment"][0]["authorized"] = AS_OF - timedelta(seconds=86832)
    r = shipments.shipment_authorized_clock(build(spark, rows), CFG).collect()[0]
    assert r.age_in_days == Decimal("1.01")
    rows["shipment"][0]["authorized"] = AS_OF + timedelta(seconds=86832)
    r = shipments.shipment_authorized_clock(build(spark, rows), CFG).collect()[0]
    assert r.age_in_days == Decimal("-1.01")


def test_sort_is_on_text_with_nulls_last(spark):
    rows = base_rows()
    dates = {1: datetime(2024, 12, 30), 2: None, 3: datetime(2025, 1, 2)}
    rows["proship_shipment_lookup"][0]["expected_delivery_date"] = dates[1]
    for sid in (2, 3):
        rows["customer_order"].append(dict(rows["customer_order"][0], order_id=sid))
        rows["shipment"].append(dict(rows["shipment"][0], shipment_id=sid, order_id=sid))
        rows["order_line"].append(dict(rows["order_line"][0], order_sku_id=10 + sid, shipment_id=sid, order_id=sid))
        rows["exporting_flags"].append(dict(rows["exporting_flags"][0], shipment_id=sid))
        rows["proship_shipment_lookup"].append(
            dict(rows["proship_shipment_lookup"][0], shipment_id=sid, expected_delivery_date=dates[sid]))
    out = [r.expected_delivery_date for r in _report(spark, rows)]
    assert out == ["01/02/25", "12/30/24", None]


def test_reno_coverage_sums_per_line(spark):
    rows = base_rows()
    rows["order_line"].append(dict(rows["order_line"][0], order_sku_id=11))
    r = coverage.reno_catalog_coverage(build(spark, rows), CFG).collect()[0]
    assert (r.sku_count, r.score) == (1, 2)
    assert {x.all_reno_skus for x in _report(spark, rows)} == {"No"}


def test_order_lookback_is_strict(spark):
    rows = base_rows()
    rows["customer_order"][0]["date_created"] = datetime(2024, 11, 1)  # exactly as_of - 365 days
    assert _report(spark, rows) == []


def test_backorder_or_null_flag_excludes(spark):
    for value in (1, None):
        rows = base_rows()
        rows["shipment"][0]["is_backorder"] = value
        assert _report(spark, rows) == []


def test_current_state_decides(spark):
    rows = base_rows()
    rows["shipment"].append(dict(rows["shipment"][0], shipped_date=datetime(2025, 10, 28),
                                 updated_at=datetime(2025, 10, 28)))
    assert _report(spark, rows) == []


def test_description_rules(spark):
    rows = base_rows()
    colors = {1: "Red", 2: "&nbsp;", 3: "&#160;", 4: None, 5: "", 6: "x&NbSp;y"}
    rows["sku"] = [dict(rows["sku"][0], sku=SKU + i, color=c) for i, c in colors.items()]
    got = {r.sku - SKU: r.description for r in stock.sku_description(build(spark, rows)).collect()}
    assert got == {1: "M Red", 2: "M", 3: "M", 4: None, 5: "M ", 6: "M"}


def test_stock_null_versus_zero(spark):
    rows = base_rows()
    rows["inventory_summary"] = [dict(id=1, sku=SKU, quantity=0, location_type_id=6, loc_max_units=10,
                                      container_key="A")]
    r = _report(spark, rows)[0]
    assert r.description == "M Red"
    assert (r.reno, r.indy, r.brooklyn, r.reno_staging, r.brooklyn_docks) == (0, 0, 0, 0, 0)


def test_dock_units_repeat_by_pick_bins(spark):
    rows = base_rows()
    moving_stock_rows(rows, stock_id=1, sku=SKU, quantity=10, parent=500, task_id=1, dock_name="Reno Staging")
    for i in range(2):
        rows["inventory_summary"].append(dict(id=100 + i, sku=SKU, quantity=1 + i, location_type_id=1,
                                              loc_max_units=5, container_key=f"P{i}"))
        rows["wh_storage_unit"].append(dict(id=2000 + i, inventory_summary_id=100 + i, loc1=f"A{i}"))
    for i in range(3):
        rows["inventory_summary"].append(dict(id=200 + i, sku=SKU, quantity=1 + i, location_type_id=7,
                                              loc_max_units=5, container_key=f"M{i}"))
        rows["wh_storage_unit"].append(dict(id=3000 + i, inventory_summary_id=200 + i, loc1=f"B{i}"))
    wh = build(spark, rows)
    r = [x for x in docks.dock_stock(wh, CFG).collect() if x.sku == SKU][0]
    assert r.reno_staging == 60
    assert docks.dock_movements(wh, CFG).count() == 6


def test_brooklyn_docks_fallbacks(spark):
    rows = base_rows()
    moving_stock_rows(rows, stock_id=1, sku=SKU, quantity=1, parent=None, task_id=1)
    moving_stock_rows(rows, stock_id=2, sku=SKU, quantity=2, parent=41179, task_id=2, dock_name="Dock 7")
    moving_stock_rows(rows, stock_id=3, sku=SKU, quantity=4, parent=999, task_id=3)
    r = docks.dock_stock(build(spark, rows), CFG).collect()[0]
    assert r.brooklyn_docks == 4


def test_transaction_choice_checks_creator_then_completer(spark):
    rows = base_rows()
    moving_stock_rows(rows, stock_id=1, sku=SKU, quantity=3, parent=500, task_id=1, dock_name="Indy Stage")
    # a newer transaction by an unknown creator is passed over
    rows["inventory_transaction"].append(dict(id=99, inventory_work_queue_id=1, created_admin_id=77,
                                              completed_admin_id=None, created_at=datetime(2025, 10, 31),
                                              loaded_at=datetime(2025, 10, 31)))
    wh = build(spark, rows)
    assert [(r.transaction_id, r.completed_admin_id) for r in docks.latest_task_transaction(wh, CFG).collect()] == [(10, 2)]
    assert docks.dock_stock(wh, CFG).collect()[0].indy_stage == 3
    # a newer transaction by known staff with no completer drops the stock
    rows["inventory_transaction"][-1]["created_admin_id"] = 1
    wh = build(spark, rows)
    assert docks.dock_stock(wh, CFG).count() == 0


def test_unlisted_dock_keeps_a_row_of_zeros(spark):
    rows = base_rows()
    moving_stock_rows(rows, stock_id=1, sku=SKU, quantity=3, parent=500, task_id=1, dock_name="Unlisted")
    r = _report(spark, rows)[0]
    assert r.description == "M Red"
    assert (r.reno_transit, r.reno_staging, r.indy_transit, r.indy_stage, r.brooklyn_docks) == (0, 0, 0, 0, 0)


def test_indy_coverage_counts_bins_not_units(spark):
    rows = base_rows()
    rows["inventory_summary"] = [
        dict(id=1, sku=SKU, quantity=5, location_type_id=8, loc_max_units=10, container_key="A"),
        dict(id=2, sku=SKU, quantity=5, location_type_id=8, loc_max_units=10, container_key="B"),
    ]
    r = _report(spark, rows)[0]
    assert r.all_indy_skus == "No" and r.indy == 10
