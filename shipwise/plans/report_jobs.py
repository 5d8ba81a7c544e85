"""Runnable jobs for the fulfilment report and its parts.

Each job takes a session and the folder holding the input tables, and returns
a DataFrame. Jobs whose output is a maintained table write it first (under the
shared folder, see `shipwise.sources.sinks`) and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.config import REPORTING_CLOCK, ReportConfig
from shipwise.operators import coverage, docks, history, report, shipments, stock
from shipwise.sources import sinks, snapshots
from shipwise.sources.tables import Warehouse


def _setup(spark: SparkSession, root: str, as_of: datetime | None = None,
           cfg: ReportConfig | None = None) -> tuple[Warehouse, ReportConfig]:
    cfg = cfg or ReportConfig()
    return Warehouse(spark, root), cfg.at(as_of or cfg.as_of or REPORTING_CLOCK)


def fulfilment_report(spark: SparkSession, root: str, as_of: datetime | None = None,
                      cfg: ReportConfig | None = None, out: str | None = None,
                      lines: str | None = None) -> DataFrame:
    """Write the report for its as_of date and return it in delivery-date text order.

    The table at `out` (default: `fulfilment_report` under the shared folder) is
    kept by report_date; a rerun for the same date replaces that date. Its lines
    come from the shipment-line table at `lines`, as the `shipment_lines` job wrote
    it; without one, that job runs first, so that the report never misses a line.
    """
    wh, cfg = _setup(spark, root, as_of, cfg)
    out = out or sinks.table_for(spark, "fulfilment_report", root)
    table = spark.read.parquet(lines) if lines else shipment_lines(spark, root)
    sinks.write_dated(report.report_rows(wh, cfg, table), out, "report_date", cfg.as_of)
    written = sinks.read_dated(spark, out, "report_date", cfg.as_of).select(report.REPORT_COLUMNS)
    return written.orderBy(F.col("expected_delivery_date").asc_nulls_last(), "shipment_id", "sku")


def fulfilment_report_frame(spark: SparkSession, root: str, as_of: datetime | None = None,
                            cfg: ReportConfig | None = None) -> DataFrame:
    """The ordered report as a lazy DataFrame, without writing it."""
    wh, cfg = _setup(spark, root, as_of, cfg)
    return report.fulfilment_report(wh, cfg)


def shipment_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated shipment-line table the report reads, and return it.

    Each run adds a complete new version, so a report that is reading keeps the one it began with.
    """
    wh, _ = _setup(spark, root)
    out = out or sinks.table_for(spark, "shipment_lines", root)
    version = snapshots.write_next(shipments.shipment_lines(wh), out)
    return spark.read.parquet(snapshots.version_path(out, version))


def shipment_current(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert the shipment change feed into the current-shipment table and return the table.

    The stored current rows and the incoming changes are merged by greatest
    updated_at per shipment and written as the table's next snapshot, so a
    change older than the stored row never overwrites it and rerunning the
    same input leaves the table's content unchanged.
    """
    from shipwise.sources.tables import TABLE_SCHEMAS

    wh, _ = _setup(spark, root)
    table = table or sinks.table_for(spark, "shipment_current", root)
    stored = snapshots.read_latest(spark, table, TABLE_SCHEMAS["shipment"])
    merged = shipments.latest_versions(stored.unionByName(wh.shipment), "shipment_id", "updated_at")
    version = snapshots.write_next(merged.select(shipments.SHIPMENT_STATE_COLUMNS), table)
    return spark.read.parquet(snapshots.version_path(table, version))


def shipment_authorized_clock(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    wh, cfg = _setup(spark, root, as_of)
    return shipments.shipment_authorized_clock(wh, cfg)


def pending_shipments(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    wh, cfg = _setup(spark, root, as_of)
    return shipments.pending_shipments(wh, cfg)


def requeued_shipments(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    wh, cfg = _setup(spark, root, as_of)
    return shipments.requeued_shipments(wh, cfg)


def flagged_queue(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    wh, cfg = _setup(spark, root, as_of)
    return shipments.flagged_queue(wh, cfg)


def reno_catalog_coverage(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    wh, cfg = _setup(spark, root, as_of)
    return coverage.reno_catalog_coverage(wh, cfg)


def indy_stock_coverage(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    wh, cfg = _setup(spark, root, as_of)
    return coverage.indy_stock_coverage(wh, cfg)


def shipment_profile(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    wh, cfg = _setup(spark, root, as_of)
    return coverage.shipment_profile(wh, cfg)


def sku_description(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _setup(spark, root)
    return stock.sku_description(wh)


def site_stock(spark: SparkSession, root: str) -> DataFrame:
    wh, cfg = _setup(spark, root)
    return stock.site_stock(wh, cfg)


def live_move_tasks(spark: SparkSession, root: str) -> DataFrame:
    wh, cfg = _setup(spark, root)
    return docks.live_move_tasks(wh, cfg)


def dock_pallets(spark: SparkSession, root: str) -> DataFrame:
    wh, cfg = _setup(spark, root)
    return docks.dock_pallets(wh, cfg)


def latest_task_transaction(spark: SparkSession, root: str) -> DataFrame:
    wh, cfg = _setup(spark, root)
    return docks.latest_task_transaction(wh, cfg)


def pick_locations(spark: SparkSession, root: str) -> DataFrame:
    wh, cfg = _setup(spark, root)
    return docks.pick_locations(wh, cfg)


def dock_movements(spark: SparkSession, root: str) -> DataFrame:
    wh, cfg = _setup(spark, root)
    return docks.dock_movements(wh, cfg)


def dock_stock(spark: SparkSession, root: str) -> DataFrame:
    wh, cfg = _setup(spark, root)
    return docks.dock_stock(wh, cfg)


def dock_units(spark: SparkSession, root: str) -> DataFrame:
    wh, cfg = _setup(spark, root)
    return docks.dock_units(wh, cfg)


def warehouse_inventory(spark: SparkSession, root: str, as_of: datetime | None = None,
                        out: str | None = None) -> DataFrame:
    """Write the per-SKU stock position for the as_of date and return it."""
    wh, cfg = _setup(spark, root, as_of)
    out = out or sinks.table_for(spark, "warehouse_inventory", root)
    sinks.write_dated(stock.warehouse_inventory(wh, cfg), out, "position_date", cfg.as_of)
    return sinks.read_dated(spark, out, "position_date", cfg.as_of).select(stock.INVENTORY_COLUMNS)


def snapshot_dates(last: datetime, days: int) -> list[datetime]:
    """`days` reporting clocks one day apart, ending at `last`."""
    from datetime import timedelta

    return [last - timedelta(days=days - 1 - i) for i in range(days)]


def report_snapshot_history(spark: SparkSession, root: str, last: datetime | None = None, days: int = 8,
                            cfg: ReportConfig | None = None, out: str | None = None) -> DataFrame:
    """Write one report snapshot per reporting day into the history table and return them.

    All snapshots are one plan: the stock position does not depend on the
    clock, so its stages are computed once and reused by every snapshot. Each
    date is replaced as a whole, and only after all of them are computed.
    """
    from functools import reduce

    wh, cfg = _setup(spark, root, last, cfg)
    clocks = snapshot_dates(cfg.as_of, days)
    out = out or sinks.table_for(spark, "fulfilment_report_history", root)
    snapshots = [
        report.report_rows(wh, cfg.at(c)).select(
            F.lit(sinks.date_key(c)).cast("date").alias("snapshot_date"), *report.REPORT_COLUMNS
        )
        for c in clocks
    ]
    sinks.write_partitions(reduce(DataFrame.unionByName, snapshots), out, "snapshot_date", clocks)
    return reduce(DataFrame.union, [
        sinks.read_dated(spark, out, "snapshot_date", c).select(
            F.lit(c.date()).alias("snapshot_date"), *report.REPORT_COLUMNS) for c in clocks])


def unbucketed_dock_units(spark: SparkSession, root: str) -> DataFrame:
    wh, cfg = _setup(spark, root)
    return docks.unbucketed_dock_units(wh, cfg)


def dock_stock_by_node(spark: SparkSession, root: str) -> DataFrame:
    wh, cfg = _setup(spark, root)
    return docks.dock_stock_by_node(wh, cfg)


def fulfilment_report_export(spark: SparkSession, root: str, as_of: datetime | None = None,
                             cfg: ReportConfig | None = None, out: str | None = None) -> DataFrame:
    """Write the report with the source report's headings as CSV for the as_of date, and return it.

    One folder per report date, replaced on rerun; rows are in delivery-date
    text order within the file set, as staff read them.
    """
    wh, cfg = _setup(spark, root, as_of, cfg)
    out = out or sinks.table_for(spark, "fulfilment_report_export", root)
    rows = report.labelled(report.fulfilment_report(wh, cfg))
    path = f"{out}/report_date={sinks.date_key(cfg.as_of)}"
    as_is = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.write.mode("overwrite").options(**as_is).csv(path)
    written = spark.read.schema(rows.schema).options(**as_is).csv(path)
    return written.orderBy(F.col("EXPECTED_DELIVERY_DATE").asc_nulls_last(), "SHIPMENT_ID", "sku")


def queue_as_it_stood(spark: SparkSession, root: str, last: datetime | None = None, days: int = 8) -> DataFrame:
    """The flagged queue of the last days, each as it could be seen then."""
    wh, cfg = _setup(spark, root, last)
    return history.queue_as_it_stood(wh, cfg, snapshot_dates(cfg.as_of, days))


def queue_changes(spark: SparkSession, root: str, last: datetime | None = None, days: int = 8) -> DataFrame:
    """New, gone and altered rows of the flagged queue, day by day."""
    wh, cfg = _setup(spark, root, last)
    return history.queue_changes(wh, cfg, snapshot_dates(cfg.as_of, days))
