"""Whole-shipment coverage tests for the Reno catalog and Indy stock, and the queue profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.functions.columns import all_equal, midnight_days_before, yes_no
from shipwise.operators.shipments import (
    flagged_queue,
    lines_among,
    pending_shipments,
    queue_lines,
    queue_state,
    shipment_current,
)
from shipwise.sources.tables import Warehouse

COVERAGE_COLUMNS = ["shipment_id", "sku_count", "score", "line_type"]


def recent_open_shipments(wh: Warehouse, cfg: ReportConfig, within_queue: bool = False) -> DataFrame:
    """Unshipped, uncancelled, unheld shipments authorized on or after the coverage cutoff.

    With `within_queue`, only shipments flagged into the report's queue are
    considered (their states are the ones the queue already computed).
    """
    cols = ["authorized", "shipped_date", "is_cancelled", "is_hold"]
    state = queue_state(wh, cfg, cols) if within_queue else shipment_current(wh, cols)
    return state.where(
        F.col("shipped_date").isNull()
        & all_equal(["is_cancelled", "is_hold"], 0)
        & (F.col("authorized") >= midnight_days_before(cfg.as_of, cfg.coverage_lookback_days))
    ).select("shipment_id")


def eligible_lines(wh: Warehouse, cfg: ReportConfig, shipments: DataFrame | None = None,
                   within_queue: bool = False) -> DataFrame:
    """Lines of recent open shipments whose product is physical and shipped by the warehouse.

    `shipments` restricts the population further to the listed shipment ids,
    which keeps every per-shipment figure exact; `within_queue` says those ids
    all carry a flag of the report's queue, so the queue's shipment states serve.
    """
    products = wh.sku.where(all_equal(["is_bits", "is_drop_ship"], 0)).select("sku", "reno_enable")
    if shipments is None:
        lines = lines_among(wh, recent_open_shipments(wh, cfg))
    else:
        population = recent_open_shipments(wh, cfg, within_queue=within_queue).join(
            shipments.select("shipment_id"), "shipment_id", "left_semi")
        # the queue's lines are shared by every clock; other lists cut the line table first
        source = queue_lines(wh, cfg) if within_queue else wh.order_line
        lines = source.join(population, "shipment_id", "left_semi")
        if not within_queue:
            lines = lines.dropDuplicates(["order_sku_id"])
    return lines.select("order_sku_id", "shipment_id", "sku").join(products, "sku")


def _score_by_shipment(terms: DataFrame) -> DataFrame:
    """Distinct SKUs and the sum of line terms per shipment, in two partial aggregates.

    Summing per (shipment, sku) first and then per shipment gives the same sum
    as one pass over the lines, and the SKU count is the number of groups, so
    no distinct aggregate (and no row expansion) is needed.
    """
    per_sku = terms.groupBy("shipment_id", "sku").agg(F.sum("term").alias("term"))
    return per_sku.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("sku_count"), F.sum("term").alias("score")
    )


def reno_catalog_coverage(wh: Warehouse, cfg: ReportConfig,
                          shipments: DataFrame | None = None) -> DataFrame:
    """Per shipment: distinct eligible SKUs against the sum of their Reno enable flags.

    The flags are summed per line, so a SKU on two lines counts twice; the source
    report compares these two numbers and the report keeps that rule.
    """
    lines = eligible_lines(wh, cfg, shipments)
    scored = _score_by_shipment(lines.select("shipment_id", "sku", F.col("reno_enable").cast("long").alias("term")))
    return scored.select(
        "shipment_id", "sku_count", "score",
        F.when(F.col("sku_count") == 1, "SINGLE-LINE").otherwise("MULTI-LINE").alias("line_type"),
    )


def indy_bins_by_sku(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Per SKU with any Indy bin: the number of its Indy bins holding more than the threshold."""
    return (
        wh.inventory_summary.where(
            (F.col("location_type_id") == cfg.coverage_location_type) & F.col("sku").isNotNull()
        )
        .groupBy("sku")
        .agg(
            F.sum(
                F.when(F.col("quantity") > cfg.coverage_quantity_above, F.lit(1)).otherwise(F.lit(0))
            ).cast("long").alias("bins")
        )
    )


def indy_stock_coverage(wh: Warehouse, cfg: ReportConfig,
                        shipments: DataFrame | None = None) -> DataFrame:
    """Per shipment: distinct eligible SKUs against a count of Indy bins over one unit.

    Each line adds the number of its SKU's Indy bins with more than one unit
    (NULL when the SKU has no Indy bin). Counting bins per SKU once and joining
    that count to the lines gives the sum of the line-by-bin pairing without
    materialising the pairs.
    """
    lines = eligible_lines(wh, cfg, shipments)
    terms = lines.join(indy_bins_by_sku(wh, cfg), "sku", "left").select(
        "shipment_id", "sku", F.col("bins").alias("term")
    )
    scored = _score_by_shipment(terms)
    single = (F.col("score") == 1) & (F.col("sku_count") == 1)
    return scored.select(
        "shipment_id", "sku_count", "score",
        F.when(single, "SINGLE-LINE").otherwise("MULTI-LINE").alias("line_type"),
    )


PROFILE_COLUMNS = [
    "shipment_id",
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
]


def coverage_verdicts(wh: Warehouse, cfg: ReportConfig, shipments: DataFrame | None = None) -> DataFrame:
    """Per shipment: whether the Reno catalog and Indy stock cover every eligible SKU.

    Both tests share one population, so both scores are summed in the same two
    partial aggregates: per (shipment, SKU), then per shipment.
    """
    lines = eligible_lines(wh, cfg, shipments, within_queue=shipments is not None).join(
        indy_bins_by_sku(wh, cfg), "sku", "left")
    per_sku = lines.groupBy("shipment_id", "sku").agg(
        F.sum(F.col("reno_enable").cast("long")).alias("reno"), F.sum("bins").alias("indy")
    )
    return per_sku.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("sku_count"), F.sum("reno").alias("reno_score"), F.sum("indy").alias("indy_score")
    ).select(
        "shipment_id",
        (F.col("sku_count") == F.col("reno_score")).alias("reno_ok"),
        (F.col("sku_count") == F.col("indy_score")).alias("indy_ok"),
    )


def shipment_profile(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Queue rows with the Reno and Indy whole-shipment verdicts and the gift flag.

    Coverage is computed only for shipments in the queue: the verdicts are
    per shipment, so restricting the population to queued shipments changes no
    verdict and keeps the work proportional to the queue, not to all orders.
    """
    return wh.derived(("profile", cfg), lambda: _shipment_profile(wh, cfg))


def queued_shipment_ids(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Distinct shipment ids of the queue (the requeued rows add no new shipment)."""
    return wh.derived(("queued_ids", cfg),
                      lambda: pending_shipments(wh, cfg).select("shipment_id").distinct())


def _shipment_profile(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    queue = flagged_queue(wh, cfg)
    verdicts = coverage_verdicts(wh, cfg, queued_shipment_ids(wh, cfg))
    return (
        queue.join(verdicts, "shipment_id", "left")
        .select(
            "shipment_id",
            "priority_code",
            "work_type",
            "requested_ship_method",
            "expected_delivery_date",
            "expected_days_in_transit",
            "authorized_date",
            "age_in_days",
            "authorized_time",
            yes_no(F.col("reno_ok")).alias("all_reno_skus"),
            yes_no(F.col("indy_ok")).alias("all_indy_skus"),
            yes_no(F.col("is_gb") == 1).alias("is_gift"),
        )
    )
