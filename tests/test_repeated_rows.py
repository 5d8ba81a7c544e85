"""Rows repeated by a weight column."""

from __future__ import annotations

from pyspark.sql import functions as F

from shipwise.operators import docks
from tests.builders import SKU, base_rows, build, moving_stock_rows
from tests.test_report_cases import CFG


def test_each_row_comes_as_often_as_its_weight(spark):
    many = 3 * docks.COPIES_AT_ONCE
    weights = {"a": 1, "b": 7, "c": many, "d": many + 1}
    rows = docks.repeated(spark.createDataFrame(list(weights.items()), "name string, weight long"), "weight")
    assert rows.columns == ["name"]
    assert {r["name"]: r["count"] for r in rows.groupBy("name").count().collect()} == weights


def test_copies_of_one_moving_row_are_made_in_several_tasks(spark):
    rows = base_rows()
    moving_stock_rows(rows, stock_id=1, sku=SKU, quantity=10, parent=500, task_id=1, dock_name="Reno Staging")
    for i in range(800):
        rows["inventory_summary"].append(dict(id=100 + i, sku=SKU, quantity=1 + i, location_type_id=1 if i % 2 else 7,
                                              loc_max_units=5, container_key=f"P{i}"))
        rows["wh_storage_unit"].append(dict(id=2000 + i, inventory_summary_id=100 + i, loc1=f"A{i}"))
    made = docks.dock_movements(build(spark, rows), CFG).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in made) == 400 * 400
    assert len(made) > 1
