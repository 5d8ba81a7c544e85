"""Split plans, shared-out stock, real dock units and the forecast's trial, on worked cases."""

from __future__ import annotations

from datetime import datetime, timedelta

from shipwise.config import ReportConfig
from shipwise.functions.columns import age_in_days, clock, clock_time_text
from shipwise.operators import decisions, demand, docks
from tests.builders import AS_OF, SHIPMENT, SKU, base_rows, build, moving_stock_rows

CFG = ReportConfig(as_of=AS_OF)


def _stock(rows, *bins):
    """Add bins of (sku, location type, units)."""
    for sku, kind, units in bins:
        rows["inventory_summary"].append(dict(id=len(rows["inventory_summary"]) + 1, sku=sku, quantity=units,
                                              location_type_id=kind, loc_max_units=100, container_key=None))


def _line(rows, line, shipment, sku, units):
    rows["order_line"].append(dict(order_sku_id=line, order_id=1, shipment_id=shipment, sku=sku, quantity=units,
                                   created_at=datetime(2025, 10, 20)))


def test_split_plan_uses_as_few_sites_as_possible(spark):
    rows = base_rows()
    _line(rows, 11, SHIPMENT, SKU + 1, 1)
    _line(rows, 12, SHIPMENT, SKU + 2, 1)
    # Reno (6) has the first two products, Indy (8) the third, Indy putaway (9) the second
    _stock(rows, (SKU, 6, 5), (SKU + 1, 6, 5), (SKU + 1, 9, 5), (SKU + 2, 8, 5))
    got = {r.sku: (r.units, r.site, r.sites_used) for r in decisions.split_plan(build(spark, rows), CFG).collect()}
    assert got == {SKU: (2, "Reno", 2), SKU + 1: (1, "Reno", 2), SKU + 2: (1, "Indy", 2)}
    _stock(rows, (SKU + 2, 6, 1))
    assert decisions.split_plan(build(spark, rows), CFG).count() == 0  # Reno can send it whole


def test_stock_goes_to_the_earliest_promise_first(spark):
    rows = base_rows()
    for table in ("shipment", "exporting_flags", "proship_shipment_lookup"):
        rows[table] += [rows[table][0] | {"shipment_id": n} for n in (2, 3)]
    rows["proship_shipment_lookup"][1]["expected_delivery_date"] = datetime(2025, 10, 24)
    rows["proship_shipment_lookup"][2]["expected_delivery_date"] = None
    _line(rows, 11, 2, SKU, 3)
    _line(rows, 12, 3, SKU, 4)
    _stock(rows, (SKU, 6, 3), (SKU, 8, 1))
    got = {r.shipment_id: tuple(r)[2:] for r in decisions.stock_allocation(build(spark, rows), CFG).collect()}
    assert got == {2: (3, 3, True), 1: (2, 1, False), 3: (4, 0, False)}


def test_dock_units_count_a_stock_row_once(spark):
    rows = base_rows()
    moving_stock_rows(rows, stock_id=1, sku=SKU, quantity=10, parent=500, task_id=1, dock_name="Reno Staging")
    again = rows["inventory_work_queue"][0] | {"id": 2}
    rows["inventory_work_queue"].append(again)
    rows["inventory_transaction"].append(rows["inventory_transaction"][0] | {"id": 20, "inventory_work_queue_id": 2})
    wh = build(spark, rows)
    assert docks.dock_stock(wh, CFG).head().reno_staging == 20
    assert docks.dock_movements(wh, CFG).count() == 2
    assert docks.dock_units(wh, CFG).head().reno_staging == 10


def test_forecast_reads_only_earlier_weeks(spark):
    rows, start = base_rows(), datetime(2025, 8, 30)
    rows["order_line"] = []
    for week, units in ((-2, 10), (-1, 20), (0, 40)):
        _line(rows, week + 5, 1, SKU, units)
        rows["order_line"][-1]["created_at"] = start + timedelta(days=7 * week + 1)
    got = demand.demand_forecast_backtest(build(spark, rows), start, tests=2).orderBy("week_start").collect()
    assert [(r.actual_units, r.last_week_units) for r in got] == [(40, 20), (0, 40)]
    first = 0.3 * 20 + 0.7 * (0.3 * 10)
    assert abs(got[0].forecast_units - first) < 1e-9
    assert abs(got[1].forecast_units - (0.3 * 40 + 0.7 * first)) < 1e-9


def test_times_do_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = clock(datetime(2025, 3, 9, 2, 30))  # an hour that New York's clocks skip
        r = spark.range(1).select(clock_time_text(at).alias("text"), age_in_days(at, AS_OF).alias("age")).head()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert r.text == "02:03:00 AM" and str(r.age) == "236.90"
