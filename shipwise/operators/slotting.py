"""Groups of products to slot side by side, because they ship together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.functions.lineage import cut, cut_step
from shipwise.functions.running import global_running_sum
from shipwise.operators.docks import pick_locations
from shipwise.sources.tables import Warehouse


def affinities(shipped: DataFrame, groups: DataFrame) -> DataFrame:
    """sku, its own group, other group and `joint`: how often it ships with that group's products.

    A shipment's products are counted per group first, so a large shipment makes a row for each
    product and group on it, not for each pair of products.
    """
    rows = shipped.join(groups, "sku")
    held = rows.groupBy("shipment_id", F.col("group_id").alias("other")).agg(F.count("*").alias("n"))
    joint = F.col("n") - (F.col("group_id") == F.col("other")).cast("int")
    return rows.join(held, "shipment_id").groupBy("sku", "group_id", "other").agg(F.sum(joint).alias("joint"))


def joint_shipments(shipped: DataFrame, groups: DataFrame) -> int:
    """How many pairs of products of one group stand on one shipment, over all shipments."""
    held = shipped.join(groups, "sku").groupBy("shipment_id", "group_id").agg(F.count("*").alias("n"))
    return held.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).head()[0] or 0


def improve(shipped: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """`groups` (sku, group_id) after swaps of two products that each bring together more than they part.

    Half of the groups give this turn and half take. Each taking group asks for the product that
    gains most by joining it, and gives up the one whose leaving costs least. A group takes part
    in one swap a turn, so the gains add up exactly and no swap spoils another.
    """
    ties = cut(affinities(shipped, groups))

    def takes(group: str) -> F.Column:
        return F.pmod(F.xxhash64(group, F.lit(turn)), F.lit(2)) == 0

    def first(df: DataFrame, group: str, gain: str) -> DataFrame:
        order = Window.partitionBy(group).orderBy(F.desc(gain), "sku")
        return df.withColumn("nth", F.row_number().over(order)).where("nth = 1").drop("nth")

    own = ties.where("group_id = other").select("sku", F.col("joint").alias("own"))
    wishes = ties.where(~takes("group_id") & takes("other")).join(own, "sku").select(
        "sku", F.col("group_id").alias("giver"), F.col("other").alias("group_id"), (F.col("joint") - F.col("own")).alias("gain"))
    movers = cut(first(first(wishes.where("gain > 0"), "group_id", "gain"), "giver", "gain").withColumnRenamed("sku", "mover"))

    # what each product of the taking group would gain by going the other way
    there = ties.select("sku", F.col("other").alias("giver"), "joint")
    members = groups.join(F.broadcast(movers), "group_id").join(own, "sku", "left").join(there, ["sku", "giver"], "left")
    with_mover = shipped.join(F.broadcast(movers.select(F.col("mover").alias("sku"), "mover", "group_id")), "sku").select(
        "shipment_id", "mover", "group_id")
    both = shipped.join(groups, "sku").join(with_mover, ["shipment_id", "group_id"]).groupBy("sku", "mover").agg(
        F.count("*").alias("both"))
    parts = {c: F.coalesce(c, F.lit(0)) for c in ("own", "joint", "both")}
    swaps = members.join(both, ["sku", "mover"], "left").withColumn(
        "total", F.col("gain") + parts["joint"] - parts["own"] - 2 * parts["both"])
    moved = first(swaps.where("total > 0"), "group_id", "total").select(F.explode(F.array(
        F.struct(F.col("mover").alias("sku"), F.col("group_id").alias("to")), F.struct("sku", F.col("giver").alias("to"))
    )).alias("m")).select("m.*")
    return cut_step(groups.join(moved, "sku", "left").select("sku", F.coalesce("to", "group_id").alias("group_id")))


def slotting_groups(wh: Warehouse, cfg: ReportConfig, size: int = 50, turns: int = 4) -> DataFrame:
    """sku and group_id of every product in an addressed pick bin, with at most `size` to a group.

    Products start beside others that are ordered as often, in as few groups as they fit in,
    and swap places in several turns, each of which brings more joint shipments into one group.
    """
    products = pick_locations(wh, cfg).select("sku").distinct()
    shipped = cut(wh.order_line.select("shipment_id", "sku").distinct().join(products, "sku", "left_semi"))
    counts = products.join(shipped.groupBy("sku").agg(F.count("*").alias("n")), "sku", "left").select(
        "sku", F.coalesce("n", F.lit(0)).alias("n"), F.lit(1).alias("one"))
    placed = global_running_sum(counts, [F.desc("n"), F.asc("sku")], "one", "nth")
    groups = cut(placed.select("sku", F.expr(f"(nth - 1) div {size}").alias("group_id")))
    for turn in range(turns):
        groups = improve(shipped, groups, turn)
    return groups
