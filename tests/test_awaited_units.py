"""Units in motion handed out to short shipments, against a plain loop and a worked case."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from shipwise.config import ReportConfig
from shipwise.operators import awaited
from tests.builders import AS_OF, SKU, base_rows, build, moving_stock_rows

CFG = ReportConfig(as_of=AS_OF)


@pytest.mark.parametrize("seed", [1, 2])
def test_units_are_handed_out_in_turn(spark, seed):
    rng = random.Random(seed)
    # product 0 holds most rows of both sides, 5 has claims only and 6 supplies only
    claims = [(rng.choice([0, 0, 0, 1, 2, 5]), i, rng.choice([1, 2, 7])) for i in range(300)]
    supplies = [(rng.choice([0, 0, 0, 1, 2, 6]), i, rng.choice([1, 3, 40])) for i in range(80)]
    got = awaited.hand_out(spark.createDataFrame(claims, "sku long, claim_id long, units long"),
                           spark.createDataFrame(supplies, "sku long, supply_id long, units long"),
                           "sku", ["claim_id"], ["supply_id"]).collect()
    want, left = {}, {i: units for _, i, units in supplies}
    for sku, claim, units in claims:
        for other, supply, _ in supplies:
            if other == sku and (given := min(units, left[supply])):
                want[claim, supply] = given
                units -= given
                left[supply] -= given
    assert len(got) == len(want) and {(r.claim_id, r.supply_id): r.units for r in got} == want


def test_short_shipments_wait_for_moving_stock(spark):
    rows = base_rows()
    for table in ("shipment", "proship_shipment_lookup"):
        rows[table] += [rows[table][0] | {"shipment_id": n} for n in (2, 3)]
    rows["proship_shipment_lookup"][1]["expected_delivery_date"] = datetime(2025, 10, 24)
    rows["proship_shipment_lookup"].pop()  # shipment 3 has no promise
    rows["order_line"] += [rows["order_line"][0] | {"order_sku_id": 10 + n, "shipment_id": n, "quantity": 4}
                           for n in (2, 3)]
    rows["inventory_summary"].append(dict(id=1, sku=SKU, quantity=3, location_type_id=6, loc_max_units=9))
    moving_stock_rows(rows, stock_id=50, sku=SKU, quantity=2, parent=500, task_id=1, dock_name="any dock")
    moving_stock_rows(rows, stock_id=51, sku=SKU, quantity=3, parent=500, task_id=2)
    # a second storage unit on the same dock doesn't count the row twice
    rows["wh_storage_unit"].append(dict(id=7, inventory_summary_id=50, parent_storage_unit_id=500))
    # shipment 2 takes the 3 units on site and lacks 1, shipment 1 lacks 2 and shipment 3 all 4
    got = {(r.inventory_summary_id, r.shipment_id): (r.container_key, r.units)
           for r in awaited.awaited_dock_units(build(spark, rows), CFG).collect()}
    assert got == {(50, 2): ("C50", 1), (50, 1): ("C50", 1), (51, 1): ("C51", 1), (51, 3): ("C51", 2)}


def test_nothing_moves(spark):
    assert awaited.awaited_dock_units(build(spark, base_rows()), CFG).count() == 0
