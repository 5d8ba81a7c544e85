"""Refilling pick bins from the reserve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.functions.running import running_within
from shipwise.operators.docks import addressed_stock_ids
from shipwise.sources.tables import Warehouse


def pick_shortages(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Products whose addressed pick bins hold less than their highest three-day sales, and by how much."""
    units = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
    picked = wh.inventory_summary.where(F.col("location_type_id").isin(list(cfg.pick_location_types))).join(
        addressed_stock_ids(wh), "id", "left_semi").groupBy("sku").agg(F.sum(units).alias("held"))
    short = F.col("sls_max_3_day") - F.coalesce("held", F.lit(0))
    return wh.sku.select("sku", "sls_max_3_day").join(picked, "sku", "left").select(
        "sku", short.alias("shortage")).where("shortage > 0")


def replenishment_moves(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Reserve bins to empty into the pick bins, smallest first, until three days of sales are in reach.

    A running total of each product's reserve tells what is still short at every bin, so all
    bins are decided at once, also those of a product that fills a large part of the reserve.
    """
    reserve = wh.inventory_summary.where(
        F.col("location_type_id").isin(list(cfg.reserve_location_types)) & (F.col("quantity") > 0)
    ).join(pick_shortages(wh, cfg), "sku").select("id", "sku", "container_key", "quantity", "shortage")
    placed = running_within(reserve, "sku", ["quantity", "id"], ["quantity"])
    units = F.least(F.col("quantity"), F.col("shortage") - F.col("before_quantity"))
    return placed.select(F.col("id").alias("inventory_summary_id"), "sku", "container_key",
                         units.cast("long").alias("units")).where("units > 0")
