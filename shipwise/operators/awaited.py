"""Units in motion that short shipments wait for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.functions.lineage import cut
from shipwise.functions.running import running_within
from shipwise.operators.decisions import share_stock
from shipwise.operators.docks import moving_stock
from shipwise.operators.shipments import sendable_shipment_ids
from shipwise.sources.tables import Warehouse


def _in_line(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Rows with their place in the line of their key, `n` from 1, and the units before them, `start`."""
    placed = running_within(df.withColumn("one", F.lit(1)), key, order, ["one", "units"])
    return cut(placed.select(*df.columns, (F.col("before_one") + 1).alias("n"), F.col("before_units").alias("start")))


def hand_out(claims: DataFrame, supplies: DataFrame, key: str, claim_order: Sequence[str],
             supply_order: Sequence[str]) -> DataFrame:
    """Who gets how many `units` from which supply, per `key`, both sides taken in their order.

    Claims and supplies with positive `units` are laid end to end along one line per key. A
    claim is met by the supplies beside it, and each such pair begins where one of the two
    does. So the beginnings of both sides are sorted together, and counting them tells which
    claim and which supply hold there: one row per beginning, however many rows a key has.
    Returns the columns of both sides (`claims` and `supplies` share only `key` and `units`).
    """
    claimed, supplied = _in_line(claims, key, claim_order), _in_line(supplies, key, supply_order)
    begins = claimed.select(key, "start", F.lit(1).alias("claim"), F.lit(0).alias("supply")).union(
        supplied.select(key, "start", F.lit(0), F.lit(1)))
    pairs = running_within(begins, key, ["start", "claim"], ["claim", "supply"]).select(
        key, (F.col("before_claim") + F.col("claim")).alias("claim_n"),
        (F.col("before_supply") + F.col("supply")).alias("supply_n"))
    left = claimed.withColumnsRenamed({"n": "claim_n", "units": "claim_units", "start": "claim_start"})
    right = supplied.withColumnsRenamed({"n": "supply_n", "units": "supply_units", "start": "supply_start"})
    shared = F.least(F.col("claim_start") + F.col("claim_units"), F.col("supply_start") + F.col("supply_units")) \
        - F.greatest("claim_start", "supply_start")
    others = [c for c in (*claims.columns, *supplies.columns) if c not in (key, "units")]
    return pairs.join(left, [key, "claim_n"]).join(right, [key, "supply_n"]).select(
        key, *others, shared.cast("long").alias("units")).where("units > 0")


def awaited_dock_units(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """The moving stock rows that each short shipment waits for, with the units it gets from each.

    A shipment is short of what site stock leaves uncovered once it is shared out between all
    shipments that wait to be sent. Moving rows are used up by id, for the shipments promised
    first, so staff see which move to hurry for whom. A moving row counts once, however many
    tasks or storage units lead to it.
    """
    moving = cut(moving_stock(wh, cfg).select(
        F.col("stock_id").alias("inventory_summary_id"), "sku", "container_key", "units").distinct())
    short = share_stock(wh, cfg, sendable_shipment_ids(wh, cfg)).select(
        "shipment_id", "sku", F.col("due").isNull().alias("unpromised"), "due",
        (F.col("units_needed") - F.col("units_allocated")).alias("units"),
    ).where("units > 0").join(moving.select("sku").distinct(), "sku", "left_semi")
    return hand_out(short, moving, "sku", ["unpromised", "due", "shipment_id"],
                    ["inventory_summary_id", "container_key", "units"]).select(
        "inventory_summary_id", "shipment_id", "sku", "container_key", "units")
