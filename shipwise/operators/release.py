"""Whole shipments: which can leave today from one site, and which transfers let more of them leave."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.config import SITE_LABELS, ReportConfig
from shipwise.functions.lineage import cut, cut_step
from shipwise.functions.running import running_within
from shipwise.operators.decisions import pending_shipment_ids
from shipwise.operators.shipments import lines_among, sendable_shipment_ids
from shipwise.operators.stock import site_stock
from shipwise.sources.tables import Warehouse

_NO_PROMISE = "9999-12-31"


def shipment_needs(wh: Warehouse, shipments: DataFrame) -> DataFrame:
    """Units needed per shipment and product, with the shipment's earliest promise; no rows without units."""
    units = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))
    needs = lines_among(wh, shipments).groupBy("shipment_id", "sku").agg(F.sum(units).cast("long").alias("units"))
    promises = wh.proship_shipment_lookup.join(shipments, "shipment_id", "left_semi").groupBy("shipment_id").agg(
        F.min("expected_delivery_date").alias("promised"))
    return needs.where("units > 0").join(promises, "shipment_id", "left")


def reserve_whole(needs: DataFrame, stock: DataFrame, sites: list[str], order: list[str]) -> DataFrame:
    """shipment_id and `site`, the place in `sites` that covers all its needs at its turn, or NULL.

    Shipments take turns in `order` (columns of `needs`, equal on all rows of a shipment and
    unique to it). One that a single site covers takes its units there; another takes nothing.

    Turns depend on each other, yet few must wait for each other. A shipment is sure of a site
    that covers it even if all earlier undecided ones take their units there. It is out if no
    site covers it even if none of them does. Each round settles all shipments that are sure or
    out, and what they took narrows the doubt about the rest; the first undecided shipment is
    always settled, so the rounds end.
    """
    places = range(len(sites))
    rows = needs.join(stock.select("sku", *[F.greatest(F.coalesce(s, F.lit(0)), F.lit(0)).alias(f"stock{i}")
                                            for i, s in enumerate(sites)]), "sku", "left").select(
        "shipment_id", "sku", "units", *[c for c in order if c != "shipment_id"],
        *[F.coalesce(f"stock{i}", F.lit(0)).alias(f"stock{i}") for i in places],
        F.lit(None).cast("int").alias("place"), *[F.lit(True).alias(f"open{i}") for i in places])
    columns, settled = rows.columns, []
    while True:
        waiting = F.col("place").isNull()
        claims = {f"taken{i}": F.when(F.col("place") == i, F.col("units")) for i in places}
        claims |= {f"wanted{i}": F.when(waiting & F.col(f"open{i}"), F.col("units")) for i in places}
        placed = running_within(rows.withColumns(claims), "sku", order, list(claims))
        left = [F.col(f"stock{i}") - F.col(f"before_taken{i}") - F.col("units") for i in places]
        verdicts = placed.where(waiting).groupBy("shipment_id").agg(
            *[F.bool_and(F.col(f"open{i}") & (left[i] >= 0)).alias(f"may{i}") for i in places],
            *[F.bool_and(F.col(f"open{i}") & (left[i] >= F.col(f"before_wanted{i}"))).alias(f"sure{i}") for i in places])
        choice = F.coalesce(*[F.when(F.col(f"sure{i}"), F.lit(i)) for i in places],
                            F.when(~reduce(lambda a, b: a | b, [F.col(f"may{i}") for i in places]), F.lit(-1)))
        verdicts = cut_step(verdicts.select("shipment_id", choice.alias("choice"), *[f"may{i}" for i in places]))
        settled.append(verdicts.where("choice IS NOT NULL").select("shipment_id", "choice"))
        if verdicts.where("choice IS NULL").isEmpty():
            break
        # shipments that are out claim nothing any more
        rows = rows.join(verdicts, "shipment_id", "left").where("choice IS NULL OR choice >= 0").select(
            *[F.coalesce("place", "choice").alias(c) if c == "place"
              else F.coalesce(f"may{c[4:]}", c).alias(c) if c.startswith("open") else F.col(c) for c in columns])
        rows = cut_step(rows)
    return reduce(DataFrame.union, settled).select(
        "shipment_id", F.get(F.array(*map(F.lit, sites)), F.when(F.col("choice") >= 0, F.col("choice"))).alias("site"))


def _by_promise(needs: DataFrame) -> DataFrame:
    return needs.withColumn("turn", F.coalesce("promised", F.lit(_NO_PROMISE).cast("timestamp_ntz")))


def shipment_release_plan(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Every shipment that waits to be sent, and the site it can leave from whole, if any.

    Those promised first have the first choice; what they take is gone for later ones.
    """
    needs = cut(_by_promise(shipment_needs(wh, sendable_shipment_ids(wh, cfg))))
    chosen = reserve_whole(needs, site_stock(wh, cfg), cfg.site_names, ["turn", "shipment_id"])
    label = F.coalesce(*[F.when(F.col("site") == n, F.lit(SITE_LABELS.get(n, n))) for n in cfg.site_names])
    return needs.groupBy("shipment_id").agg(F.max("promised").alias("promised"), F.sum("units").alias("units")).join(
        chosen, "shipment_id").select("shipment_id", "promised", "units", label.alias("site"))


def hubs(cfg: ReportConfig) -> ReportConfig:
    """The settings with Indy's bins and its putaway bins as one site, since no transfer joins them."""
    types = dict(cfg.sites)
    return replace(cfg, sites=(("reno", types["reno"]), ("indy", types["indy"] + types["indy_putaway"]),
                               ("brooklyn", types["brooklyn"])))


def rebalance(needs: DataFrame, stock: DataFrame, sites: list[str]) -> tuple[DataFrame, DataFrame]:
    """Transfers between `sites`, and the shipments they let leave whole with their site.

    `needs` has shipment_id, sku, units and turn. Shipments that can leave without a transfer
    reserve their units first. The others share what is left at all sites together, those with
    the fewest units to move first, and each is sent from the site that then holds most of its
    units. Products are moved from sites with more than their shipments need to those with less.
    """
    already = cut(reserve_whole(needs, stock, sites, ["turn", "shipment_id"]))
    taken = needs.join(already.where("site IS NOT NULL"), "shipment_id").groupBy("sku").agg(
        *[F.sum(F.when(F.col("site") == s, F.col("units"))).alias(f"taken_{s}") for s in sites])
    free = cut(stock.join(taken, "sku", "left").select("sku", *[
        (F.greatest(F.coalesce(s, F.lit(0)), F.lit(0)) - F.coalesce(f"taken_{s}", F.lit(0))).alias(s) for s in sites]))
    short = needs.join(already.where("site IS NULL"), "shipment_id", "left_semi").join(free, "sku", "left")

    here = {s: F.sum(F.least(F.coalesce(s, F.lit(0)), F.col("units"))).alias(f"at_{s}") for s in sites}
    held = short.groupBy("shipment_id").agg(F.sum("units").alias("total"), *here.values())
    most = F.greatest(*[F.col(f"at_{s}") for s in sites])
    targets = cut(held.select("shipment_id", (F.col("total") - most).alias("moved"), F.coalesce(
        *[F.when(F.col(f"at_{s}") == most, F.lit(s)) for s in sites]).alias("target")))
    claims = cut(short.select("shipment_id", "sku", "units", "turn").join(targets, "shipment_id"))
    pool = free.select("sku", reduce(lambda a, b: a + b, [F.col(s) for s in sites]).alias("pool"))
    helped = cut(reserve_whole(claims, pool, ["pool"], ["moved", "turn", "shipment_id"]).where("site IS NOT NULL"))

    # per product, units that sites can give and units they lack stand on one line; where a
    # giver's stretch meets a taker's, that many units go from one to the other
    wanted = claims.join(helped, "shipment_id", "left_semi").groupBy("sku").agg(
        *[F.coalesce(F.sum(F.when(F.col("target") == s, F.col("units"))), F.lit(0)).alias(f"for_{s}") for s in sites])
    over = {s: F.greatest(F.col(s) - F.col(f"for_{s}"), F.lit(0)) for s in sites}
    lack = {s: F.greatest(F.col(f"for_{s}") - F.col(s), F.lit(0)) for s in sites}

    def start(of: dict, site: str) -> F.Column:
        return reduce(lambda a, b: a + b, [of[s] for s in sites[: sites.index(site)]], F.lit(0))

    moves = [F.struct(F.lit(SITE_LABELS.get(a, a)).alias("from_site"), F.lit(SITE_LABELS.get(b, b)).alias("to_site"), (
        F.least(start(over, a) + over[a], start(lack, b) + lack[b]) - F.greatest(start(over, a), start(lack, b))
    ).cast("long").alias("units")) for a in sites for b in sites if a != b]
    transfers = wanted.join(free, "sku").select("sku", F.explode(F.array(*moves)).alias("move")).select(
        "sku", "move.*").where("units > 0")
    return transfers, helped.join(targets, "shipment_id").select("shipment_id", F.col("target").alias("site"))


def site_rebalance_plan(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Units of each product to move between Reno, Indy and Brooklyn so that more queued shipments leave whole."""
    cfg = hubs(cfg)
    needs = cut(_by_promise(shipment_needs(wh, pending_shipment_ids(wh, cfg))))
    return rebalance(needs, site_stock(wh, cfg), cfg.site_names)[0]
