"""Bin, container, task and staff figures over the stock and task tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.config import SITE_LABELS, ReportConfig
from shipwise.functions.columns import clock, elapsed_seconds, is_live_task
from shipwise.operators.docks import known_staff, live_move_tasks
from shipwise.operators.stock import site_stock
from shipwise.sources.tables import Warehouse

STOCK_ROW_COLUMNS = ["id", "sku", "location_type_id", "container_key", "quantity"]


def bin_capacity_utilization(wh: Warehouse) -> DataFrame:
    """Units against capacity per location type, and bins over their rated capacity."""
    inv = wh.inventory_summary
    rated = F.col("loc_max_units") > 0
    return (
        inv.groupBy("location_type_id")
        .agg(
            F.count(F.lit(1)).alias("bins"),
            F.count(F.when(rated, 1)).alias("rated_bins"),
            F.coalesce(F.sum(F.when(rated, F.col("quantity"))), F.lit(0)).cast("long").alias("units"),
            F.coalesce(F.sum(F.when(rated, F.col("loc_max_units"))), F.lit(0)).cast("long").alias("capacity"),
            F.count(F.when(rated & (F.col("quantity") > F.col("loc_max_units")), 1)).alias("over_capacity_bins"),
        )
        .withColumn(
            "utilization",
            F.when(F.col("capacity") != 0, F.col("units").cast("double") / F.col("capacity")),
        )
    )


def negative_stock_bins(wh: Warehouse) -> DataFrame:
    """Stock rows recording fewer than zero units."""
    return wh.inventory_summary.where(F.col("quantity") < 0).select(STOCK_ROW_COLUMNS)


def unaddressed_pick_bins(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Pick-bin stock that no addressed storage unit holds."""
    addressed = wh.wh_storage_unit.where(F.col("loc1").isNotNull() & (F.col("loc1") != "")).select(
        F.col("inventory_summary_id").alias("id")
    )
    return (
        wh.inventory_summary.where(F.col("location_type_id").isin(list(cfg.pick_location_types)))
        .join(addressed, "id", "left_anti")
        .select(STOCK_ROW_COLUMNS)
    )


def stuck_tasks(wh: Warehouse, cfg: ReportConfig, min_days: int = 7) -> DataFrame:
    """Live container tasks started at least `min_days` days before the clock."""
    from datetime import timedelta

    bound = clock(cfg.as_of - timedelta(days=min_days))
    return wh.inventory_work_queue.where(is_live_task() & (F.col("started_date") <= bound)).select(
        F.col("id").alias("task_id"), "container_key", "sku", "work_type_id", "started_date",
        (elapsed_seconds(F.col("started_date"), clock(cfg.as_of)) / F.lit(86400.0)).alias("age_days"),
    )


def task_cycle_time(wh: Warehouse) -> DataFrame:
    """Hours from start to completion of finished container tasks, per work type."""
    done = wh.inventory_work_queue.where(
        F.col("started_date").isNotNull() & F.col("completed_date").isNotNull()
        & F.col("cancelled_date").isNull() & (F.col("completed_date") >= F.col("started_date"))
    ).select("work_type_id",
             (elapsed_seconds(F.col("started_date"), F.col("completed_date")) / F.lit(3600.0)).alias("hours"))
    return done.groupBy("work_type_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.avg("hours").alias("avg_hours"), F.max("hours").alias("max_hours")
    )


def staff_productivity(wh: Warehouse) -> DataFrame:
    """Transactions and distinct tasks completed per known staff member per day."""
    tx = (
        wh.inventory_transaction.select("id", "inventory_work_queue_id", "completed_admin_id", "created_at")
        .join(known_staff(wh).withColumnRenamed("id", "completed_admin_id"), "completed_admin_id", "left_semi")
        .select(F.col("completed_admin_id").alias("admin_id"), F.to_date("created_at").alias("day"),
                "id", "inventory_work_queue_id")
        .distinct()
    )
    return tx.groupBy("admin_id", "day").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("inventory_work_queue_id").alias("tasks"),
    )


def tasks_without_transactions(wh: Warehouse) -> DataFrame:
    """Container tasks no transaction names, with whether each is live."""
    named = wh.inventory_transaction.select(F.col("inventory_work_queue_id").alias("id"))
    return wh.inventory_work_queue.join(named, "id", "left_anti").select(
        F.col("id").alias("task_id"), is_live_task().alias("is_live")
    )


def dock_dwell(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Moving units per dock node and the age of the oldest live move on each dock."""
    # one row per container and product: only the earliest start matters
    tasks = live_move_tasks(wh, cfg).groupBy("container_key", "sku").agg(F.min("started_date").alias("started_date"))
    moving = (
        wh.inventory_summary.where(
            (F.col("location_type_id") == cfg.dock_location_type) & (F.col("quantity") > 0)
        )
        .select("id", "container_key", "sku", "quantity")
        .join(tasks, ["container_key", "sku"])
        .groupBy("id", "quantity")
        .agg(F.min("started_date").alias("oldest_start"))
    )
    holders = wh.wh_storage_unit.where(F.col("inventory_summary_id").isNotNull()).select(
        F.col("inventory_summary_id").alias("id"), F.col("parent_storage_unit_id").alias("parent_id")
    )
    parents = wh.wh_storage_unit.select(F.col("id").alias("parent_id"), F.col("name").alias("parent_name"))
    placed = (
        moving.join(holders, "id")
        .join(parents, "parent_id", "left")
        .select(F.coalesce("parent_name", F.lit(cfg.unnamed_dock)).alias("dock"), "id", "quantity", "oldest_start")
        .distinct()
    )
    return (
        placed.groupBy("dock")
        .agg(F.count(F.lit(1)).alias("stock_rows"), F.sum("quantity").alias("units"),
             F.min("oldest_start").alias("oldest_start"))
        .withColumn("max_age_days",
                    elapsed_seconds(F.col("oldest_start"), clock(cfg.as_of)) / F.lit(86400.0))
    )


def location_type_stock(wh: Warehouse) -> DataFrame:
    """Units and capacity of each product in each location type."""
    return (
        wh.inventory_summary.where(F.col("sku").isNotNull())
        .groupBy("sku", "location_type_id")
        .agg(F.count(F.lit(1)).alias("bins"), F.sum("quantity").alias("units"),
             F.sum("loc_max_units").alias("capacity"))
    )


def container_sku_mix(wh: Warehouse) -> DataFrame:
    """Containers holding more than one product."""
    rows = wh.inventory_summary.where(F.col("container_key").isNotNull() & F.col("sku").isNotNull())
    per_sku = rows.groupBy("container_key", "sku").agg(F.sum("quantity").alias("units"))
    types = rows.select("container_key", "location_type_id").distinct().groupBy("container_key").agg(
        F.count("location_type_id").alias("location_types")
    )
    return (
        per_sku.groupBy("container_key")
        .agg(F.count(F.lit(1)).alias("skus"), F.sum("units").alias("units"))
        .where(F.col("skus") >= 2)
        .join(types, "container_key")
        .select("container_key", "skus", "units", "location_types")
    )


def top_skus_by_site(wh: Warehouse, cfg: ReportConfig, k: int = 10) -> DataFrame:
    """The `k` products with the most units at each site.

    A rank filter over a per-site window: Spark keeps only the best `k` rows per
    site in each task before the shuffle (a group limit), so a site's whole
    product list never meets in one task.
    """
    sites = site_stock(wh, cfg)
    long = sites.select(
        "sku",
        F.explode(F.array(*[
            F.struct(F.lit(SITE_LABELS.get(n, n)).alias("site"), F.col(n).alias("units"))
            for n in cfg.site_names
        ])).alias("s"),
    ).select(F.col("s.site").alias("site"), "sku", F.col("s.units").cast("long").alias("units"))
    ranked = long.where(F.col("units").isNotNull()).withColumn(
        "site_rank",
        F.row_number().over(Window.partitionBy("site").orderBy(F.col("units").desc(), F.col("sku").asc())),
    )
    return ranked.where(F.col("site_rank") <= k).select("site", "site_rank", "sku", "units")
