"""The line-level fulfilment report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.operators.coverage import shipment_profile
from shipwise.operators.shipments import queue_flagged_ids, queue_lines, shipment_lines
from shipwise.operators.stock import warehouse_inventory
from shipwise.sources.tables import Warehouse

REPORT_COLUMNS = [
    "shipment_id",
    "sku",
    "sku_units_in_shipment",
    "total_skus_in_shipment",
    "priority_code",
    "work_type",
    "requested_ship_method",
    "expected_delivery_date",
    "expected_days_in_transit",
    "authorized_date",
    "age_in_days",
    "authorized_time",
    "all_reno_skus",
    "all_indy_skus",
    "is_gift",
    "description",
    "master_inventory",
    "reno_transit",
    "reno_staging",
    "reno",
    "indy_transit",
    "indy_stage",
    "indy",
    "indy_putaway",
    "brooklyn_docks",
    "brooklyn",
]

# The column headings of the source report, for exports read by people.
REPORT_LABELS = {
    "shipment_id": "SHIPMENT_ID",
    "sku": "sku",
    "sku_units_in_shipment": "sku_units_in_shipment",
    "total_skus_in_shipment": "total_skus_in_shipment",
    "priority_code": "PRIORITY_CODE_1",
    "work_type": "WORK_TYPE",
    "requested_ship_method": "REQUESTED_SHIP_METHOD",
    "expected_delivery_date": "EXPECTED_DELIVERY_DATE",
    "expected_days_in_transit": "EXPECTED_DAYS_IN_TRANSIT",
    "authorized_date": "AUTHORIZED_date",
    "age_in_days": "AGE_IN_DAYS",
    "authorized_time": "AUTHORIZED_time",
    "all_reno_skus": "all_reno_skus",
    "all_indy_skus": "all_indy_skus",
    "is_gift": "IS_GIFT?",
    "description": "description",
    "master_inventory": "Master Inventory",
    "reno_transit": "Dock Transit To Reno",
    "reno_staging": "Reno Staging",
    "reno": "Reno",
    "indy_transit": "Indy Transit",
    "indy_stage": "Indy Stage",
    "indy": "Indy",
    "indy_putaway": "Indy Putaway",
    "brooklyn_docks": "BK Docks",
    "brooklyn": "Brooklyn",
}


def report_rows(wh: Warehouse, cfg: ReportConfig, lines: DataFrame | None = None) -> DataFrame:
    """The report's rows, unordered. `lines` is a stored table of shipment lines to read them from.

    Each line of a queued shipment pairs with every profile row of its shipment
    (a requeued shipment's lines appear twice) and carries its SKU's full stock
    position; stock is not allocated between shipments. Lines, shipment states
    and stock are computed only for the queue's shipments and products.
    """
    profile = shipment_profile(wh, cfg)
    # lines and stock of every shipment flagged into the queue: both are exact per
    # shipment and per product, and neither depends on the clock, so reports for
    # several clocks in one plan share them
    if lines is None:
        lines = wh.derived(("report_lines", cfg.at(None)), lambda: shipment_lines(wh, lines=queue_lines(wh, cfg)))
    else:
        lines = lines.join(queue_flagged_ids(wh, cfg), "shipment_id", "left_semi")
    stock = wh.derived(
        ("report_stock", cfg.at(None)),
        lambda: warehouse_inventory(wh, cfg, skus=lines.select("sku").distinct()),
    )
    return (
        lines.drop("order_sku_id")
        .join(profile, "shipment_id")
        .join(stock, "sku", "left")
        .select(REPORT_COLUMNS)
    )


def fulfilment_report(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """The report, ordered by the delivery-date text ascending with NULLs last.

    Shipment and product follow in the order, so the rows of one date can be sorted in many tasks.
    """
    return report_rows(wh, cfg).orderBy(F.col("expected_delivery_date").asc_nulls_last(), "shipment_id", "sku")


def labelled(report: DataFrame) -> DataFrame:
    """The report with the source report's column headings (for CSV exports)."""
    return report.select([F.col(c).alias(REPORT_LABELS.get(c, c)) for c in report.columns])
