"""Where customer orders stand, and how the work queues grew and shrank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.functions.columns import clock, elapsed_micros
from shipwise.operators.shipments import lines_among, shipment_current
from shipwise.sources.tables import Warehouse

_MICROS_PER_HOUR = 3_600_000_000.0


def order_status(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """One row per order: its shipments by stage, open units, and the next delivery promise.

    Cancelled shipments don't count. A shipment is shipped, else exported into the warehouse
    system, else waiting; only the last two have open units and promises still to keep. Lines,
    flags and promises are summed per shipment first, so a shipment with many of them adds one
    row to its order.
    """
    state = shipment_current(wh, ["order_id", "imported_date", "shipped_date", "is_cancelled"]).where(
        F.coalesce(F.col("is_cancelled") != 1, F.lit(True)))
    stage = F.when(F.col("shipped_date").isNotNull(), "shipped").when(
        F.col("imported_date").isNotNull(), "exported").otherwise("waiting")
    shipments = state.select("shipment_id", "order_id", stage.alias("stage"))
    open_ids = shipments.where("stage <> 'shipped'").select("shipment_id")
    flags = wh.exporting_flags.select("shipment_id").distinct().withColumn("is_flagged", F.lit(True))
    units = lines_among(wh, open_ids).groupBy("shipment_id").agg(F.sum("quantity").alias("units"))
    promises = wh.proship_shipment_lookup.join(open_ids, "shipment_id", "left_semi").groupBy("shipment_id").agg(
        F.max("expected_delivery_date").alias("promise"))
    detailed = shipments.join(flags, "shipment_id", "left").join(units, "shipment_id", "left").join(
        promises, "shipment_id", "left")

    def count(condition: F.Column) -> F.Column:
        return F.count(F.when(condition, 1))

    per_order = detailed.groupBy("order_id").agg(
        *[count(F.col("stage") == s).alias(s) for s in ("shipped", "exported", "waiting")],
        count((F.col("stage") == "waiting") & F.col("is_flagged")).alias("flagged"),
        F.sum("units").alias("open_units"), F.min("promise").alias("next_promise"))
    held = (F.col("is_hold") == 1) | (F.col("is_temp_hold") == 1)
    return wh.customer_order.join(per_order, "order_id", "left").select(
        "order_id", "is_cancelled", F.coalesce(held, F.lit(False)).alias("on_hold"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("shipped", "exported", "waiting", "flagged", "open_units")],
        "next_promise", F.coalesce(F.col("next_promise") < clock(cfg.as_of), F.lit(False)).alias("overdue"))


def queue_stays(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Each shipment's stay in a work queue: work_type_id, entered_at, and left_at or NULL if it still waits.

    A stay starts at the first flag and ends when the shipment is exported, shipped or first
    cancelled. Stays that end before they start, and what happens from the clock on, don't count.
    """
    entries = wh.exporting_flags.where(F.col("work_type_id").isNotNull()).groupBy("shipment_id", "work_type_id").agg(
        F.min("flagged_at").alias("entered_at"))
    exits = wh.shipment.groupBy("shipment_id").agg(
        F.max_by("imported_date", "updated_at").alias("imported"),
        F.max_by("shipped_date", "updated_at").alias("shipped"),
        F.min(F.when(F.col("is_cancelled") == 1, F.col("updated_at"))).alias("cancelled"))
    left = F.least("imported", "shipped", "cancelled")  # passes over NULLs
    stays = entries.join(exits, "shipment_id").select("shipment_id", "work_type_id", "entered_at", left.alias("left_at"))
    now = clock(cfg.as_of)
    return stays.where((F.col("entered_at") < now) & (F.col("left_at").isNull() | (F.col("left_at") > F.col("entered_at")))
                       ).withColumn("left_at", F.when(F.col("left_at") < now, F.col("left_at")))


def queue_backlog_by_day(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Per queue and day with an entry or exit: shipments entered, left and still waiting, and hours waited.

    Stays become entry and exit events, which are summed per day; the running balance goes over
    one row per queue and day, a table no longer than the calendar.
    """
    stays = queue_stays(wh, cfg)
    waited = elapsed_micros(F.col("entered_at"), F.col("left_at"))
    events = F.array(
        F.struct(F.to_date("entered_at").alias("day"), F.lit(1).alias("entry"), F.lit(0).alias("exit"),
                 F.lit(None).cast("long").alias("waited")),
        F.struct(F.to_date("left_at").alias("day"), F.lit(0).alias("entry"), F.lit(1).alias("exit"),
                 waited.alias("waited")))
    days = stays.select("work_type_id", F.explode(events).alias("e")).where("e.day IS NOT NULL").groupBy(
        "work_type_id", "e.day").agg(F.sum("e.entry").alias("entered"), F.sum("e.exit").alias("exited"),
                                     F.sum("e.waited").alias("waited"))
    until = Window.partitionBy("work_type_id").orderBy("day")
    return days.select("work_type_id", "day", "entered", "exited",
                       F.sum(F.col("entered") - F.col("exited")).over(until).alias("waiting"),
                       (F.col("waited") / F.when(F.col("exited") > 0, F.col("exited")) / _MICROS_PER_HOUR
                        ).alias("avg_hours"))
