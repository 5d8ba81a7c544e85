"""Runnable jobs for the operations, decision, inventory, demand and storage figures.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; `as_of` (where the figure depends on the clock) defaults to the
reporting clock of `shipwise.config`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shipwise.config import ReportConfig
from shipwise.operators import (
    arrivals,
    awaited,
    decisions,
    demand,
    inventory,
    operations,
    orders,
    release,
    replenishment,
    slotting,
    storage,
)
from shipwise.sources.tables import Warehouse


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def _cfg(as_of: datetime | None) -> ReportConfig:
    cfg = ReportConfig()
    return cfg.at(as_of) if as_of else cfg


# queue, shipment and carrier operations

def flag_queue_summary(spark: SparkSession, root: str) -> DataFrame:
    return operations.flag_queue_summary(_wh(spark, root))


def stale_flags(spark: SparkSession, root: str) -> DataFrame:
    return operations.stale_flags(_wh(spark, root))


def requeue_loops(spark: SparkSession, root: str) -> DataFrame:
    return operations.requeue_loops(_wh(spark, root))


def carrier_promise_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return operations.carrier_promise_conflicts(_wh(spark, root))


def ship_lead_time_by_method(spark: SparkSession, root: str) -> DataFrame:
    return operations.ship_lead_time_by_method(_wh(spark, root))


def on_time_send_rate(spark: SparkSession, root: str) -> DataFrame:
    return operations.on_time_send_rate(_wh(spark, root))


def export_latency(spark: SparkSession, root: str) -> DataFrame:
    return operations.export_latency(_wh(spark, root))


def order_split_profile(spark: SparkSession, root: str) -> DataFrame:
    return operations.order_split_profile(_wh(spark, root))


def held_orders_open_shipments(spark: SparkSession, root: str) -> DataFrame:
    return operations.held_orders_open_shipments(_wh(spark, root))


def shipment_state_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the change feed into the state-history table and return the table."""
    from shipwise.sources import sinks, snapshots

    wh = _wh(spark, root)
    table = table or sinks.table_for(spark, "shipment_state_history", root)
    stored = snapshots.read_latest(spark, table, operations.HISTORY_SCHEMA)
    merged = operations.merge_state_history(stored, wh.shipment)
    version = snapshots.write_next(merged, table)
    return spark.read.parquet(snapshots.version_path(table, version))


# fulfilment decisions

def oversold_skus(spark: SparkSession, root: str) -> DataFrame:
    return decisions.oversold_skus(_wh(spark, root), _cfg(None))


def waiting_for_units(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return decisions.waiting_for_units(_wh(spark, root), _cfg(as_of))


def split_candidates(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return decisions.split_candidates(_wh(spark, root), _cfg(as_of))


def split_plan(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return decisions.split_plan(_wh(spark, root), _cfg(as_of))


def stock_allocation(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return decisions.stock_allocation(_wh(spark, root), _cfg(as_of))


def backorder_sourcing(spark: SparkSession, root: str) -> DataFrame:
    return decisions.backorder_sourcing(_wh(spark, root), _cfg(None))


def reno_enablement_gaps(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return decisions.reno_enablement_gaps(_wh(spark, root), _cfg(as_of))


def shipment_triage(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return decisions.shipment_triage(_wh(spark, root), _cfg(as_of))


def shipment_triage_reasons(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return decisions.shipment_triage_reasons(_wh(spark, root), _cfg(as_of))


# bins, tasks and staff

def bin_capacity_utilization(spark: SparkSession, root: str) -> DataFrame:
    return inventory.bin_capacity_utilization(_wh(spark, root))


def negative_stock_bins(spark: SparkSession, root: str) -> DataFrame:
    return inventory.negative_stock_bins(_wh(spark, root))


def unaddressed_pick_bins(spark: SparkSession, root: str) -> DataFrame:
    return inventory.unaddressed_pick_bins(_wh(spark, root), _cfg(None))


def stuck_tasks(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return inventory.stuck_tasks(_wh(spark, root), _cfg(as_of))


def task_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    return inventory.task_cycle_time(_wh(spark, root))


def staff_productivity(spark: SparkSession, root: str) -> DataFrame:
    return inventory.staff_productivity(_wh(spark, root))


def tasks_without_transactions(spark: SparkSession, root: str) -> DataFrame:
    return inventory.tasks_without_transactions(_wh(spark, root))


def dock_dwell(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return inventory.dock_dwell(_wh(spark, root), _cfg(as_of))


def location_type_stock(spark: SparkSession, root: str) -> DataFrame:
    return inventory.location_type_stock(_wh(spark, root))


def container_sku_mix(spark: SparkSession, root: str) -> DataFrame:
    return inventory.container_sku_mix(_wh(spark, root))


def top_skus_by_site(spark: SparkSession, root: str) -> DataFrame:
    return inventory.top_skus_by_site(_wh(spark, root), _cfg(None))


# demand

def daily_sku_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.daily_sku_demand(_wh(spark, root))


def abc_classification(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return demand.abc_classification(_wh(spark, root), _cfg(as_of))


def days_of_cover(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return demand.days_of_cover(_wh(spark, root), _cfg(as_of))


def approx_distinct_skus_by_day(spark: SparkSession, root: str) -> DataFrame:
    return demand.approx_distinct_skus_by_day(_wh(spark, root))


def approx_queue_age_quantiles(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return demand.approx_queue_age_quantiles(_wh(spark, root), _cfg(as_of))


def heavy_hitter_skus(spark: SparkSession, root: str) -> DataFrame:
    return demand.heavy_hitter_skus(_wh(spark, root))


def frequent_sku_pairs(spark: SparkSession, root: str) -> DataFrame:
    return demand.frequent_sku_pairs(_wh(spark, root))


def sku_demand_forecast(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return demand.sku_demand_forecast(_wh(spark, root), _cfg(as_of))


def demand_forecast_backtest(spark: SparkSession, root: str, first_week: datetime = datetime(2025, 8, 30)) -> DataFrame:
    return demand.demand_forecast_backtest(_wh(spark, root), first_week)


# storage tree

def storage_unit_lineage(spark: SparkSession, root: str) -> DataFrame:
    return storage.storage_unit_lineage(_wh(spark, root))


def storage_unit_ancestry(spark: SparkSession, root: str) -> DataFrame:
    return storage.storage_unit_ancestry(_wh(spark, root))


def storage_unit_root(spark: SparkSession, root: str) -> DataFrame:
    return storage.storage_unit_root(_wh(spark, root))


def storage_loops(spark: SparkSession, root: str) -> DataFrame:
    return storage.storage_loops(_wh(spark, root))


def stock_rollup_by_node(spark: SparkSession, root: str) -> DataFrame:
    return storage.stock_rollup_by_node(_wh(spark, root))


# models

def requeue_risk_model(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    from shipwise.operators import requeue_model

    return requeue_model.requeue_risk_model(_wh(spark, root), _cfg(as_of))


# orders, queues and whole shipments

def order_status(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return orders.order_status(_wh(spark, root), _cfg(as_of))


def queue_backlog_by_day(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return orders.queue_backlog_by_day(_wh(spark, root), _cfg(as_of))


def replenishment_moves(spark: SparkSession, root: str) -> DataFrame:
    return replenishment.replenishment_moves(_wh(spark, root), _cfg(None))


def shipment_release_plan(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return release.shipment_release_plan(_wh(spark, root), _cfg(as_of))


def site_rebalance_plan(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return release.site_rebalance_plan(_wh(spark, root), _cfg(as_of))


def awaited_dock_units(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return awaited.awaited_dock_units(_wh(spark, root), _cfg(as_of))


def move_arrival_forecast(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Forecasts for the clock and the eight weeks before it, which show how good they are."""
    cfg = _cfg(as_of)
    return arrivals.move_arrival_forecast(_wh(spark, root), cfg, arrivals.weekly_clocks(cfg.as_of))


def slotting_groups(spark: SparkSession, root: str) -> DataFrame:
    return slotting.slotting_groups(_wh(spark, root), _cfg(None))
