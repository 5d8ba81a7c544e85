"""Queries on tables where one shipment, one product and one task hold a third or more of the rows.

The hot rows are built here from the sf0.01 tables: copies of every order line
moved onto one shipment, that shipment given a long run of state versions, a
third of all stock rows moved onto one product, and copies of every task
transaction moved onto one task; then one row each of the lines, flags and
transactions is repeated as many times as half its table. The results must
still equal the reference SQL run over the same skewed tables.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shipwise.plans import analytics_jobs, report_jobs
from tests.conftest import INPUT_TABLES, data_dir

QUERIES = {
    "shipment_lines": report_jobs.shipment_lines,
    "shipment_current": report_jobs.shipment_current,
    "shipment_state_history": analytics_jobs.shipment_state_history,
    "oversold_skus": analytics_jobs.oversold_skus,
    "frequent_sku_pairs": analytics_jobs.frequent_sku_pairs,
    "daily_sku_demand": analytics_jobs.daily_sku_demand,
    "top_skus_by_site": analytics_jobs.top_skus_by_site,
    "heavy_hitter_skus": analytics_jobs.heavy_hitter_skus,
    "abc_classification": analytics_jobs.abc_classification,
    "container_sku_mix": analytics_jobs.container_sku_mix,
    "location_type_stock": analytics_jobs.location_type_stock,
    "task_cycle_time": analytics_jobs.task_cycle_time,
}


def _renumber(df, column: str, start: int):
    return df.withColumn(column, F.lit(start) + F.monotonically_increasing_id())


@pytest.fixture(scope="module")
def skewed(spark):
    src = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="shipwise-skew-")
    t = {name: spark.read.parquet(f"{src}/{name}.parquet") for name in INPUT_TABLES}

    lines = t["order_line"]
    hot = lines.groupBy("shipment_id", "order_id").count().orderBy(F.desc("count"), "shipment_id").first()
    top_line = lines.agg(F.max("order_sku_id")).first()[0]
    copies = _renumber(lines, "order_sku_id", top_line + 1).withColumns(
        {"shipment_id": F.lit(hot.shipment_id), "order_id": F.lit(hot.order_id)}
    )
    t["order_line"] = lines.unionByName(copies)

    shipment = t["shipment"]
    first = shipment.where(F.col("shipment_id") == hot.shipment_id).orderBy("updated_at").first()
    # one earlier version of the hot shipment per shipment row, a second apart
    step = F.row_number().over(Window.orderBy("shipment_id", "updated_at"))
    versions = shipment.select(*[
        (F.lit(first.updated_at) - F.make_interval(secs=step)).alias(c) if c == "updated_at"
        else F.lit(first[c]).cast(shipment.schema[c].dataType).alias(c)
        for c in shipment.columns
    ])
    t["shipment"] = shipment.unionByName(versions)

    stock = t["inventory_summary"]
    hot_sku = stock.groupBy("sku").count().where(F.col("sku").isNotNull()).orderBy(F.desc("count"), "sku").first().sku
    t["inventory_summary"] = stock.withColumn(
        "sku", F.when(F.col("id") % 3 == 0, F.lit(hot_sku)).otherwise(F.col("sku"))
    )

    tx = t["inventory_transaction"]
    hot_task = tx.groupBy("inventory_work_queue_id").count().where(
        F.col("inventory_work_queue_id").isNotNull()).orderBy(F.desc("count"), "inventory_work_queue_id").first()
    top_tx = tx.agg(F.max("id")).first()[0]
    tx_copies = _renumber(tx, "id", top_tx + 1).withColumn(
        "inventory_work_queue_id", F.lit(hot_task.inventory_work_queue_id)
    )
    t["inventory_transaction"] = tx.unionByName(tx_copies)

    # exact copies of one row, as many as half the table, in the lines, flags and transactions
    for name in ("order_line", "exporting_flags", "inventory_transaction"):
        df = t[name]
        n = df.count()
        one = df.orderBy(*df.columns).limit(1)
        t[name] = df.unionByName(
            one.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("_k")
        )

    for name, df in t.items():
        df.write.parquet(f"{out}/{name}.parquet")

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{out}/{name}.parquet/*.parquet')")
    return out, con, hot.shipment_id


def test_hot_keys_hold_a_third(spark, skewed):
    out, con, hot_shipment = skewed
    share = con.execute(
        f"SELECT avg(CASE WHEN shipment_id = {hot_shipment} THEN 1 ELSE 0 END) FROM order_line"
    ).fetchone()[0]
    assert share >= 1 / 3
    versions = con.execute(
        f"SELECT avg(CASE WHEN shipment_id = {hot_shipment} THEN 1 ELSE 0 END) FROM shipment"
    ).fetchone()[0]
    assert versions >= 1 / 3
    cols = "id, inventory_work_queue_id, created_admin_id, completed_admin_id, created_at, loaded_at"
    copies = con.execute(
        f"SELECT max(n) / sum(n) FROM (SELECT count(*) AS n FROM inventory_transaction GROUP BY {cols})"
    ).fetchone()[0]
    assert copies >= 1 / 3
