"""Shipment state, order lines and the flagged work queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.functions.columns import (
    age_in_days,
    all_equal,
    clock_time_text,
    date_text,
    days_before,
)
from shipwise.sources.tables import TABLE_SCHEMAS, Warehouse

SHIPMENT_STATE_COLUMNS = [f.name for f in TABLE_SCHEMAS["shipment"].fields]

QUEUE_COLUMNS = [
    "shipment_id",
    "priority_code",
    "work_type",
    "requested_ship_method",
    "expected_delivery_date",
    "expected_send_date",
    "expected_days_in_transit",
    "authorized_date",
    "age_in_days",
    "authorized_time",
    "is_gb",
]


def latest_versions(changes: DataFrame, key: str, version: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest `version` per `key`, from a change feed.

    Rows equal in (key, version) are copies, so each column's value at the greatest
    version comes from that row, and columns a caller drops are never read. This is
    an aggregate, not a window: every map task combines its own rows per key before
    the shuffle, so a key with a huge number of changes sends one row per task, not
    all of its history.
    """
    cols = [c for c in (columns or changes.columns) if c not in (key, version)]
    return changes.groupBy(key).agg(
        *[F.max_by(c, version).alias(c) for c in cols], F.max(version).alias(version))


def shipment_current(wh: Warehouse, columns: Sequence[str] | None = None,
                     among: tuple[str, DataFrame] | None = None) -> DataFrame:
    """Current state of every shipment: its change-feed row with the latest updated_at.

    `columns` narrows the state to the fields a caller needs (the key and
    updated_at are always kept). `among` is (name, frame of shipment_id): the
    change feed is first cut to those shipments, so the state aggregation
    works only on them; the state of each listed shipment is unchanged.
    """
    if among is None:
        full = wh.derived(
            "shipment_current",
            lambda: latest_versions(wh.shipment, "shipment_id", "updated_at").select(SHIPMENT_STATE_COLUMNS),
        )
    else:
        label, ids = among
        full = wh.derived(
            ("shipment_current", label),
            lambda: latest_versions(
                wh.shipment.join(ids.select("shipment_id"), "shipment_id", "left_semi"),
                "shipment_id", "updated_at",
            ).select(SHIPMENT_STATE_COLUMNS),
        )
    if columns is None:
        return full
    return full.select("shipment_id", *[c for c in columns if c not in ("shipment_id", "updated_at")], "updated_at")


def distinct_lines(wh: Warehouse) -> DataFrame:
    """Order lines, one per order_sku_id (repeated rows of one id are copies)."""
    return wh.derived("distinct_lines", lambda: wh.order_line.dropDuplicates(["order_sku_id"]))


def lines_among(wh: Warehouse, shipments: DataFrame) -> DataFrame:
    """Distinct lines of the given shipments: the line table is cut before removing repeats."""
    listed = wh.order_line.join(shipments.select("shipment_id"), "shipment_id", "left_semi")
    return listed.dropDuplicates(["order_sku_id"])


def lines_of(wh: Warehouse, label: str, shipments: DataFrame) -> DataFrame:
    """As `lines_among`, shared under `label`, which must tell the lists of shipments apart."""
    return wh.derived(("lines_of", label), lambda: lines_among(wh, shipments))


def queue_lines(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Distinct lines of every shipment flagged into the report's queue (independent of the clock)."""
    return lines_of(wh, f"queue{cfg.queue_id}", queue_flagged_ids(wh, cfg))


def shipment_lines(wh: Warehouse, shipments: DataFrame | None = None,
                   lines: DataFrame | None = None) -> DataFrame:
    """Each order line with its units and its shipment's count of distinct SKUs.

    `shipments` (a frame with a shipment_id column) restricts the result to
    whole shipments, so the per-shipment count stays exact while the lines of
    every other shipment are never aggregated. `lines` supplies distinct lines
    already cut to whole shipments.
    """
    if lines is None:
        lines = distinct_lines(wh) if shipments is None else lines_among(wh, shipments)
    lines = lines.select("order_sku_id", "shipment_id", "sku", "quantity")
    # distinct (shipment, sku) first: partial aggregation removes repeats map-side
    per_shipment = (
        lines.select("shipment_id", "sku").where(F.col("sku").isNotNull())
        .distinct()
        .groupBy("shipment_id").agg(F.count(F.lit(1)).alias("total_skus_in_shipment"))
    )
    return (
        lines.join(per_shipment, "shipment_id", "left")
        .select(
            "order_sku_id",
            "shipment_id",
            "sku",
            F.col("quantity").alias("sku_units_in_shipment"),
            F.coalesce("total_skus_in_shipment", F.lit(0)).alias("total_skus_in_shipment"),
        )
    )


def authorized_clock_columns(cfg: ReportConfig, authorized: str = "authorized") -> list:
    ts = F.col(authorized)
    return [
        date_text(ts).alias("authorized_date"),
        age_in_days(ts, cfg.as_of).alias("age_in_days"),
        clock_time_text(ts).alias("authorized_time"),
    ]


def shipment_authorized_clock(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Authorization date text, time text and age in days of each shipment."""
    return shipment_current(wh, ["authorized"]).select(
        "shipment_id", *authorized_clock_columns(cfg)
    )


def pending_shipments(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Distinct queue rows of open, unexported shipments flagged into the report's queue.

    A flag, its shipment's current state, the shipment's order and each carrier
    promise form one pairing; holds, cancellations, back orders, drop ships,
    exports and shipping exclude it, as does an order older than the lookback.
    """
    return wh.derived(("pending", cfg), lambda: _pending_shipments(wh, cfg))


def queue_flagged_ids(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Distinct shipments carrying a flag of the report's queue."""
    return wh.derived(
        ("queue_flagged", cfg.queue_id),
        lambda: wh.exporting_flags.where(F.col("work_type_id") == F.lit(cfg.queue_id)).select("shipment_id").distinct(),
    )


def queue_state(wh: Warehouse, cfg: ReportConfig, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of the shipments flagged into the report's queue only."""
    return shipment_current(wh, columns, among=(f"queue{cfg.queue_id}", queue_flagged_ids(wh, cfg)))


SENDABLE_COLUMNS = ["order_id", "authorized", "imported_date", "shipped_date", "is_backorder",
                    "is_drop_ship", "is_cancelled", "is_hold", "is_temp_hold"]


def sendable(wh: Warehouse, cfg: ReportConfig, state: DataFrame) -> DataFrame:
    """The shipments of `state` that wait to be sent: open, not exported, and their order recent and free of holds."""
    open_state = state.where(
        all_equal(["is_backorder", "is_drop_ship", "is_cancelled", "is_hold", "is_temp_hold"], 0)
        & F.col("imported_date").isNull()
        & F.col("shipped_date").isNull()
    ).select("shipment_id", "order_id", "authorized")
    orders = wh.customer_order.where(
        all_equal(["is_cancelled", "is_hold", "is_temp_hold"], 0)
        & (F.col("date_created") > days_before(cfg.as_of, cfg.order_lookback_days))
    ).select("order_id")
    return open_state.join(orders, "order_id", "left_semi")


def sendable_shipment_ids(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """All shipments that wait to be sent, flagged into a queue or not."""
    return sendable(wh, cfg, shipment_current(wh, SENDABLE_COLUMNS)).select("shipment_id")


def _pending_shipments(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    waiting = sendable(wh, cfg, queue_state(wh, cfg, SENDABLE_COLUMNS))
    # flags and promises lose their repeats before they meet, so a shipment with many of
    # both makes no more pairs than it has rows in the queue
    flags = wh.exporting_flags.where(F.col("work_type_id") == F.lit(cfg.queue_id)).select(
        "shipment_id", "priority_code", "work_type", "is_gb"
    ).distinct()
    promises = wh.proship_shipment_lookup.join(queue_flagged_ids(wh, cfg), "shipment_id", "left_semi").select(
        "shipment_id", "requested_ship_method",
        date_text(F.col("expected_delivery_date")).alias("expected_delivery_date"),
        date_text(F.col("expected_send_date")).alias("expected_send_date"),
        "expected_days_in_transit",
    ).distinct()
    return (
        flags.join(waiting, "shipment_id")
        .join(promises, "shipment_id")
        .select(
            "shipment_id",
            "priority_code",
            "work_type",
            "requested_ship_method",
            "expected_delivery_date",
            "expected_send_date",
            "expected_days_in_transit",
            *authorized_clock_columns(cfg),
            "is_gb",
        )
    )


def open_requeues(wh: Warehouse) -> DataFrame:
    """Shipments with an export attempt marked for requeue and not yet processed."""
    return wh.exporting_shipments.where(
        F.coalesce(F.col("requeue") == 1, F.lit(False))
        & F.coalesce(F.col("requeue_processed") == 0, F.lit(False))
    ).select("shipment_id")


def requeued_shipments(wh: Warehouse, cfg: ReportConfig,
                       pending: DataFrame | None = None) -> DataFrame:
    """The pending queue rows whose shipment has an open requeue (an existence test)."""
    pending = pending if pending is not None else pending_shipments(wh, cfg)
    return pending.join(open_requeues(wh), "shipment_id", "left_semi")


def flagged_queue(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """The queue as the report sees it: every pending row, plus a second copy of requeued rows.

    The pending rows are computed once and each is repeated once, or twice when
    its shipment has an open requeue, which is the bag union of the pending rows
    and their requeued subset without planning the pending rows twice.
    """
    pending = pending_shipments(wh, cfg)
    requeued = open_requeues(wh).distinct().withColumn("_copies", F.lit(2))
    return (
        pending.join(requeued, "shipment_id", "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)))))
        .select(pending.columns)
    )
