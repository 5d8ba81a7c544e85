"""The report's queue as staff saw it on past days, and what changed from one day to the next."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.functions.columns import clock
from shipwise.functions.lineage import cut, cut_step
from shipwise.operators.coverage import PROFILE_COLUMNS, shipment_profile
from shipwise.operators.shipments import queue_flagged_ids
from shipwise.sources.tables import Warehouse

#: When a row of each dated table became known.
KNOWN_SINCE = {
    "shipment": "updated_at",
    "exporting_flags": "flagged_at",
    "exporting_shipments": "attempted_at",
    "proship_shipment_lookup": "quoted_at",
    "order_line": "created_at",
}
UNDATED = ("customer_order", "sku", "inventory_summary")


def known_at(wh: Warehouse, as_of: datetime) -> Warehouse:
    """The warehouse with only those rows of the dated tables that were known at a time."""
    dated = {name: wh[name].where(F.col(since) <= clock(as_of)) for name, since in KNOWN_SINCE.items()}
    return Warehouse(wh.spark, wh.root, dated | {name: wh[name] for name in UNDATED})


def of_queue(wh: Warehouse, cfg: ReportConfig) -> Warehouse:
    """The dated tables cut down to the shipments ever flagged into the report's queue.

    Every day is then replayed on these few rows instead of on the whole history.
    """
    ids = cut(queue_flagged_ids(wh, cfg))
    dated = {name: cut(wh[name].join(ids, "shipment_id", "left_semi").select(wh[name].columns)) for name in KNOWN_SINCE}
    return Warehouse(wh.spark, wh.root, dated | {name: wh[name] for name in UNDATED})


def queue_as_it_stood(wh: Warehouse, cfg: ReportConfig, clocks: Sequence[datetime]) -> DataFrame:
    """snapshot_date and the queue's profile rows as they could be seen at each of `clocks`.

    Rows that became known later don't count, so a later export, cancellation or quote changes
    no earlier day. Orders, products and stock keep no history and are taken as they are.
    Each day is stored before the next is replayed, so that no task holds the joins of all days.
    """
    queue = of_queue(wh, cfg)
    return reduce(DataFrame.union, [
        cut_step(shipment_profile(known_at(queue, at), cfg.at(at)).select(
            F.lit(at.date()).alias("snapshot_date"), *PROFILE_COLUMNS))
        for at in clocks])


def queue_changes(wh: Warehouse, cfg: ReportConfig, clocks: Sequence[datetime]) -> DataFrame:
    """Rows that stand in the queue a different number of times than the day before.

    `clocks` are consecutive days; the first is only compared with. Every row is counted for its
    own day as now and for the next as before, so one grouping compares all days, repeated rows
    included. The age isn't compared, as it changes daily.
    """
    columns = [c for c in PROFILE_COLUMNS if c != "age_in_days"]
    counted = queue_as_it_stood(wh, cfg, clocks).groupBy("snapshot_date", *columns).agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("snapshot_date").alias("day"), none.alias("before"), F.col("n").alias("now")),
        F.struct(F.date_add("snapshot_date", 1).alias("day"), F.col("n").alias("before"), none.alias("now")))
    compared = counted.select(*columns, F.explode(sides).alias("side")).where(
        F.col("side.day").between(F.lit(clocks[0].date() + timedelta(days=1)), F.lit(clocks[-1].date()))
    ).groupBy("side.day", *columns).agg(F.sum("side.before").alias("copies_before"), F.sum("side.now").alias("copies_now"))
    return compared.where("copies_before <> copies_now").select(
        F.col("day").alias("snapshot_date"), *columns, "copies_before", "copies_now")
