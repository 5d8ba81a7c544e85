"""The decisions the report supports: waiting for units, oversold, split, back-order sourcing.

The source report lists stock beside each queued line and leaves these calls
to staff; these operators make them from the same figures.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.config import SITE_LABELS, ReportConfig
from shipwise.functions.columns import all_equal
from shipwise.functions.running import global_running_sum
from shipwise.operators.coverage import eligible_lines
from shipwise.operators.docks import dock_stock
from shipwise.operators.shipments import lines_among, pending_shipments, shipment_current, shipment_lines
from shipwise.operators.stock import available_units, site_stock
from shipwise.sources.tables import Warehouse


def open_shipments(wh: Warehouse) -> DataFrame:
    """Current states not shipped and not cancelled (a NULL cancellation flag fails)."""
    return shipment_current(wh, ["shipped_date", "is_cancelled", "is_backorder"]).where(
        F.col("shipped_date").isNull() & all_equal(["is_cancelled"], 0)
    )


def oversold_skus(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Products whose units on open shipments exceed the units held at the sites."""
    demand = (
        lines_among(wh, open_shipments(wh)).where(F.col("quantity").isNotNull())
        .groupBy("sku").agg(F.sum("quantity").alias("open_units"))
    )
    sites = site_stock(wh, cfg).select("sku", available_units(cfg).alias("available_units"))
    return (
        demand.join(sites, "sku", "left")
        .select("sku", "open_units", F.coalesce("available_units", F.lit(0)).cast("long").alias("available_units"))
        .where(F.col("open_units") > F.col("available_units"))
        .withColumn("shortfall", F.col("open_units") - F.col("available_units"))
    )


def pending_shipment_ids(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    return pending_shipments(wh, cfg).select("shipment_id").distinct()


def stocked_skus(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """SKUs with positive units at the sites or moving on the docks."""
    sites = site_stock(wh, cfg).select("sku", available_units(cfg).alias("site_units"))
    moving = dock_stock(wh, cfg)
    dock_units = reduce(lambda a, b: a + b, [F.coalesce(F.col(b), F.lit(0)) for b in cfg.bucket_names])
    docks = moving.select("sku", dock_units.alias("dock_units"))
    return (
        sites.join(docks, "sku", "full")
        .where((F.coalesce("site_units", F.lit(0)) > 0) | (F.coalesce("dock_units", F.lit(0)) > 0))
        .select("sku")
    )


def waiting_for_units(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Lines of pending queue shipments whose product has no positive stock anywhere."""
    lines = shipment_lines(wh, shipments=pending_shipment_ids(wh, cfg))
    return lines.join(stocked_skus(wh, cfg), "sku", "left_anti").select(
        "order_sku_id", "shipment_id", "sku", F.col("sku_units_in_shipment").alias("units")
    )


def shipment_demand(wh: Warehouse, shipments: DataFrame) -> DataFrame:
    """Units needed per (shipment, SKU) over the listed shipments, NULL quantities as 0."""
    return (
        lines_among(wh, shipments)
        .groupBy("shipment_id", "sku")
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("long").alias("units_needed"))
    )


def site_supply(wh: Warehouse, cfg: ReportConfig, demand: DataFrame) -> DataFrame:
    """Demand rows with each site's total (0 when missing) and whether it can supply the row."""
    sites = site_stock(wh, cfg)
    joined = demand.join(sites, "sku", "left")
    cols = [F.col(c) for c in demand.columns]
    for name in cfg.site_names:
        total = F.coalesce(F.col(name), F.lit(0))
        cols.append(total.alias(name))
        cols.append(((total >= F.col("units_needed")) & (total > 0)).alias(f"{name}_ok"))
    return joined.select(cols)


def split_candidates(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Pending queue shipments no single site can ship whole but the sites together can."""
    supply = site_supply(wh, cfg, shipment_demand(wh, pending_shipment_ids(wh, cfg)))
    per_site = [F.sum(F.col(f"{n}_ok").cast("long")).alias(n) for n in cfg.site_names]
    any_ok = reduce(lambda a, b: a | b, [F.col(f"{n}_ok") for n in cfg.site_names])
    scored = supply.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.bool_and(any_ok).alias("_all_supplied"),
        *per_site,
    )
    return scored.select(
        "shipment_id", "sku_count", F.greatest(*[F.col(n) for n in cfg.site_names]).alias("best_single_site_skus"),
        "_all_supplied",
    ).where(F.col("_all_supplied") & (F.col("best_single_site_skus") < F.col("sku_count"))).drop("_all_supplied")


def split_plan(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """The site that should send each product of a shipment to be split, with as few sites as possible.

    Every combination of sites is tried on every shipment, the smallest first (15 for four
    sites), and the first that supplies all its products is taken. Shipments that one site
    can send whole, or that all sites together can't, have no plan.
    """
    sites = cfg.site_names
    ways = [way for n in range(1, len(sites) + 1) for way in combinations(sites, n)]
    supply = site_supply(wh, cfg, shipment_demand(wh, pending_shipment_ids(wh, cfg)))

    def supplies_all(way: tuple[str, ...]) -> F.Column:
        return F.bool_and(reduce(lambda a, b: a | b, [F.col(f"{n}_ok") for n in way]))

    best = F.coalesce(*[F.when(supplies_all(way), F.lit(i)) for i, way in enumerate(ways)])
    plans = supply.groupBy("shipment_id").agg(best.alias("_way")).where(F.col("_way") >= len(sites))
    used = F.get(F.array(*[F.array(*map(F.lit, way)) for way in ways]), F.col("_way"))
    sender = F.coalesce(*[
        F.when(F.col(f"{n}_ok") & F.array_contains(used, n), F.lit(SITE_LABELS.get(n, n))) for n in sites
    ])
    return supply.join(plans, "shipment_id").select(
        "shipment_id", "sku", F.col("units_needed").alias("units"), sender.alias("site"),
        F.size(used).alias("sites_used"))


def share_stock(wh: Warehouse, cfg: ReportConfig, shipments: DataFrame) -> DataFrame:
    """Each product's site stock shared out between `shipments`: their units needed and allocated.

    Shipments are served by their earliest promised delivery (`due`), those without a promise
    last, then by id. A running total of the units needed before each shipment tells what
    is left for it; the total is taken in ranges, so a product on most shipments is no
    burden to one task.
    """
    units = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
    needs = lines_among(wh, shipments).groupBy("shipment_id", "sku").agg(
        F.sum(units).cast("long").alias("units_needed"))
    due = wh.proship_shipment_lookup.join(shipments, "shipment_id", "left_semi").groupBy("shipment_id").agg(
        F.min("expected_delivery_date").alias("due"))
    order = [F.col("sku").asc(), F.col("due").asc_nulls_last(), F.col("shipment_id").asc()]
    queued = global_running_sum(needs.join(due, "shipment_id", "left"), order, "units_needed", "_through")
    before = F.col("_through") - F.col("units_needed")
    starts = queued.groupBy("sku").agg(F.min(before).alias("_start"))
    supply = site_stock(wh, cfg).select("sku", F.greatest(available_units(cfg), F.lit(0)).alias("_supply"))
    left = F.coalesce("_supply", F.lit(0)) - (before - F.col("_start"))
    return queued.join(starts, "sku").join(supply, "sku", "left").select(
        "shipment_id", "sku", "due", "units_needed",
        F.greatest(F.least(F.col("units_needed"), left), F.lit(0)).cast("long").alias("units_allocated"))


def stock_allocation(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Each product's site stock shared out between the pending queue shipments that need it.

    `shipment_covered` tells whether all products of a shipment get what they need.
    """
    shared = share_stock(wh, cfg, pending_shipment_ids(wh, cfg))
    covered = shared.groupBy("shipment_id").agg(
        F.bool_and(F.col("units_allocated") == F.col("units_needed")).alias("shipment_covered"))
    return shared.join(covered, "shipment_id").select(
        "shipment_id", "sku", "units_needed", "units_allocated", "shipment_covered")


def backorder_sourcing(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """For each back-ordered open shipment line, the sites holding enough units to supply it."""
    backordered = open_shipments(wh).where(F.col("is_backorder") == 1).select("shipment_id")
    demand = shipment_demand(wh, backordered).where(F.col("units_needed") > 0)
    sites = site_stock(wh, cfg)
    offers = F.explode(F.array(*[
        F.struct(F.lit(SITE_LABELS.get(n, n)).alias("site"), F.col(n).alias("site_units"))
        for n in cfg.site_names
    ])).alias("offer")
    return (
        demand.join(sites, "sku")
        .select("shipment_id", "sku", "units_needed", offers)
        .select("shipment_id", "sku", "offer.site", "units_needed", F.col("offer.site_units").cast("long").alias("site_units"))
        .where(F.col("site_units") >= F.col("units_needed"))
    )


def reno_enablement_gaps(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Products on recent open shipments that the Reno catalog does not enable."""
    lines = eligible_lines(wh, cfg).where(~F.coalesce(F.col("reno_enable") == 1, F.lit(False)))
    return lines.groupBy("sku").agg(
        F.first("reno_enable").alias("reno_enable"),
        F.count_distinct("shipment_id").alias("shipments"),
    )


TRIAGE_LABELS = ("flagging_fault", "replacement", "waiting_for_units", "oversold", "split", "ready")


def _triage_figures(wh: Warehouse, cfg: ReportConfig, replacement_queues) -> DataFrame:
    """One row per shipment flagged into the queue with the facts triage decides on."""
    # one pass over the flags of the queue and the replacement queues marks both
    queued = (
        wh.exporting_flags.where(F.col("work_type_id").isin([cfg.queue_id, *replacement_queues]))
        .groupBy("shipment_id")
        .agg(F.max(F.col("work_type_id") == cfg.queue_id).alias("_queued"),
             F.max(F.col("work_type_id").isin(list(replacement_queues))).alias("_replacement"))
        .where(F.col("_queued"))
        .select("shipment_id", F.when(F.col("_replacement"), F.lit(True)).alias("_replacement"))
    )
    flagged = queued.select("shipment_id")
    pending = pending_shipment_ids(wh, cfg).withColumn("_pending", F.lit(True))
    demand = shipment_demand(wh, flagged)
    supply = site_supply(wh, cfg, demand)
    oversold = oversold_skus(wh, cfg).select("sku").withColumn("_oversold", F.lit(True))
    total = available_units(cfg)
    any_ok = reduce(lambda a, b: a | b, [F.col(f"{n}_ok") for n in cfg.site_names])
    per_site = [F.sum(F.col(f"{n}_ok").cast("long")).alias(n) for n in cfg.site_names]
    figures = (
        supply.join(oversold, "sku", "left")
        .groupBy("shipment_id")
        .agg(
            F.count(F.lit(1)).alias("sku_count"),
            F.count(F.when(total <= 0, 1)).alias("skus_without_stock"),
            F.count(F.when(F.col("_oversold"), 1)).alias("oversold_skus"),
            F.bool_and(any_ok).alias("_all_supplied"),
            *per_site,
        )
        .withColumn("best_single_site_skus", F.greatest(*[F.col(n) for n in cfg.site_names]))
    )
    return (
        queued.join(pending, "shipment_id", "left")
        .join(figures, "shipment_id", "left")
    )


def shipment_triage(wh: Warehouse, cfg: ReportConfig, replacement_queues=(41, 42)) -> DataFrame:
    """One label per shipment flagged into the report's queue, with the figures behind it.

    Labels, first match wins:
    - flagging_fault: the shipment is not pending (no current state, already
      exported, shipped, cancelled, held or back-ordered, or its order fails
      the report's order tests) or has no lines;
    - replacement: it is also flagged into a replacement or corporate queue;
    - waiting_for_units: some SKU has no positive units at any site;
    - oversold: some SKU's units on all open shipments exceed the site total;
    - waiting_for_units: some SKU needs more units than any one site holds;
    - split: no single site can ship it whole but the sites together can;
    - ready: one site can ship it whole.
    """
    joined = _triage_figures(wh, cfg, replacement_queues)
    label = (
        F.when(F.col("_pending").isNull() | F.col("sku_count").isNull(), "flagging_fault")
        .when(F.col("_replacement").isNotNull(), "replacement")
        .when(F.col("skus_without_stock") > 0, "waiting_for_units")
        .when(F.col("oversold_skus") > 0, "oversold")
        .when(~F.col("_all_supplied"), "waiting_for_units")
        .when(F.col("best_single_site_skus") < F.col("sku_count"), "split")
        .otherwise("ready")
    )
    return joined.select(
        "shipment_id",
        label.alias("label"),
        F.coalesce("sku_count", F.lit(0)).cast("long").alias("sku_count"),
        F.coalesce("skus_without_stock", F.lit(0)).cast("long").alias("skus_without_stock"),
        F.coalesce("oversold_skus", F.lit(0)).cast("long").alias("oversold_skus"),
        F.coalesce("best_single_site_skus", F.lit(0)).cast("long").alias("best_single_site_skus"),
    )


def shipment_triage_reasons(wh: Warehouse, cfg: ReportConfig, replacement_queues=(41, 42)) -> DataFrame:
    """Every triage reason that holds for each shipment flagged into the queue, one row each.

    The triage label keeps only the first matching reason; here a shipment
    that is both oversold and short at every site, or a replacement that also
    needs a split, shows each of them. The reasons are those of the label:
    flagging_fault, replacement, waiting_for_units (a SKU with no stock, or
    one no site holds enough of), oversold and split; a shipment with none of
    them is ready.
    """
    joined = _triage_figures(wh, cfg, replacement_queues)
    fault = F.col("_pending").isNull() | F.col("sku_count").isNull()
    # an unknown test counts as not holding, as it does for the label
    waiting = (F.col("skus_without_stock") > 0) | F.coalesce(~F.col("_all_supplied"), F.lit(False))
    holds = [
        (fault, "flagging_fault"),
        (F.col("_replacement").isNotNull(), "replacement"),
        (~fault & waiting, "waiting_for_units"),
        (~fault & (F.col("oversold_skus") > 0), "oversold"),
        (~fault & ~waiting & (F.col("best_single_site_skus") < F.col("sku_count")), "split"),
    ]
    found = F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in holds]), lambda r: r.isNotNull())
    return joined.select(
        "shipment_id",
        F.explode(F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("ready")))).alias("reason"),
    )
