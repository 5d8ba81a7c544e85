"""Queue, shipment and carrier operations figures built on the shipment change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions.columns import all_equal, elapsed_seconds
from shipwise.functions.running import next_within_key
from shipwise.operators.shipments import SHIPMENT_STATE_COLUMNS, distinct_lines, shipment_current
from shipwise.sources.tables import Warehouse


def open_unexported(wh: Warehouse) -> DataFrame:
    """Current states not yet exported, shipped or cancelled (shipment_id, authorized)."""
    state = shipment_current(wh, ["authorized", "imported_date", "shipped_date", "is_cancelled"])
    return state.where(
        F.col("imported_date").isNull() & F.col("shipped_date").isNull() & all_equal(["is_cancelled"], 0)
    ).select("shipment_id", "authorized")


def lines_per_shipment(wh: Warehouse) -> DataFrame:
    """Per shipment: its distinct lines and their summed quantity (NULL when all are NULL)."""
    return distinct_lines(wh).groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )


def flag_queue_summary(wh: Warehouse) -> DataFrame:
    """Size and age of every work queue over open, unexported shipments.

    Lines are summed per shipment before meeting the queues, so the line table
    is aggregated once no matter how many queues flag a shipment.
    """
    queued = (
        wh.exporting_flags.where(F.col("work_type_id").isNotNull())
        .select("work_type_id", "shipment_id").distinct()
        .join(open_unexported(wh), "shipment_id")
    )
    return (
        queued.join(lines_per_shipment(wh), "shipment_id", "left")
        .groupBy("work_type_id")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
            F.min("authorized").alias("oldest_authorized"),
        )
    )


def stale_flags(wh: Warehouse) -> DataFrame:
    """Queue flags left on shipments that have already shipped or been cancelled."""
    state = shipment_current(wh, ["shipped_date", "is_cancelled"]).where(
        F.col("shipped_date").isNotNull() | F.coalesce(F.col("is_cancelled") == 1, F.lit(False))
    )
    return (
        wh.exporting_flags.select("shipment_id", "work_type_id").distinct()
        .join(state, "shipment_id")
        .select("shipment_id", "work_type_id", "shipped_date", "is_cancelled")
    )


def requeue_loops(wh: Warehouse, min_attempts: int = 3) -> DataFrame:
    """Shipments sent back to the export queue at least `min_attempts` times."""
    attempts = wh.exporting_shipments.where(F.col("requeue") == 1).distinct()
    return (
        attempts.groupBy("shipment_id")
        .agg(
            F.count(F.lit(1)).alias("requeue_attempts"),
            F.bool_or(F.coalesce(F.col("requeue_processed") == 0, F.lit(False))).alias("open_requeue"),
            F.min("attempted_at").alias("first_requeue_at"),
            F.max("attempted_at").alias("last_requeue_at"),
        )
        .where(F.col("requeue_attempts") >= min_attempts)
    )


def carrier_promise_conflicts(wh: Warehouse) -> DataFrame:
    """Shipments with more than one differing carrier promise."""
    promises = wh.proship_shipment_lookup.select(
        "shipment_id", "requested_ship_method", "expected_delivery_date",
        "expected_send_date", "expected_days_in_transit",
    ).distinct()
    return (
        promises.groupBy("shipment_id")
        .agg(
            F.count(F.lit(1)).alias("promises"),
            F.count_distinct("expected_delivery_date").alias("delivery_dates"),
            F.count_distinct("expected_send_date").alias("send_dates"),
        )
        .where(F.col("promises") >= 2)
    )


def _hours(start: str, end: str):
    return elapsed_seconds(F.col(start), F.col(end)) / F.lit(3600.0)


def ship_lead_time_by_method(wh: Warehouse) -> DataFrame:
    """Hours from authorization to shipping, per requested ship method."""
    shipped = shipment_current(wh, ["authorized", "shipped_date"]).where(
        F.col("authorized").isNotNull() & F.col("shipped_date").isNotNull()
    ).select("shipment_id", _hours("authorized", "shipped_date").alias("hours"))
    methods = wh.proship_shipment_lookup.where(F.col("requested_ship_method").isNotNull()).select(
        "shipment_id", "requested_ship_method"
    ).distinct()
    return (
        shipped.join(methods, "shipment_id")
        .groupBy("requested_ship_method")
        .agg(F.count(F.lit(1)).alias("shipments"), F.avg("hours").alias("avg_hours"),
             F.max("hours").alias("max_hours"))
    )


def on_time_send_rate(wh: Warehouse) -> DataFrame:
    """Share of shipments leaving on or before their promised send date, per shipping day."""
    shipped = shipment_current(wh, ["shipped_date"]).where(F.col("shipped_date").isNotNull())
    promised = wh.proship_shipment_lookup.where(F.col("expected_send_date").isNotNull()).groupBy(
        "shipment_id"
    ).agg(F.to_date(F.max("expected_send_date")).alias("promised"))
    judged = shipped.join(promised, "shipment_id").select(
        F.to_date("shipped_date").alias("ship_day"),
        (F.to_date("shipped_date") <= F.col("promised")).alias("on_time"),
    )
    return (
        judged.groupBy("ship_day")
        .agg(F.count(F.lit(1)).alias("shipped"), F.count(F.when(F.col("on_time"), 1)).alias("on_time"))
        .withColumn("on_time_rate", F.col("on_time") / F.col("shipped"))
    )


def export_latency(wh: Warehouse) -> DataFrame:
    """Hours from authorization to export into the warehouse system, per authorization day."""
    exported = shipment_current(wh, ["authorized", "imported_date"]).where(
        F.col("authorized").isNotNull() & F.col("imported_date").isNotNull()
    )
    return (
        exported.select(F.to_date("authorized").alias("auth_day"),
                        _hours("authorized", "imported_date").alias("hours"))
        .groupBy("auth_day")
        .agg(F.count(F.lit(1)).alias("exported"), F.avg("hours").alias("avg_hours"),
             F.max("hours").alias("max_hours"))
    )


def order_split_profile(wh: Warehouse) -> DataFrame:
    """How many orders are sent as one, two or more shipments."""
    per_order = shipment_current(wh, ["order_id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments_per_order")
    )
    return per_order.groupBy("shipments_per_order").agg(F.count(F.lit(1)).alias("orders"))


def held_orders_open_shipments(wh: Warehouse) -> DataFrame:
    """Orders on hold that still have unshipped shipments, with the units they keep waiting."""
    held = wh.customer_order.where(
        (F.coalesce(F.col("is_hold") == 1, F.lit(False)) | F.coalesce(F.col("is_temp_hold") == 1, F.lit(False)))
        & ~F.coalesce(F.col("is_cancelled") == 1, F.lit(False))
    ).select("order_id")
    open_shipments = (
        shipment_current(wh, ["order_id", "shipped_date"])
        .where(F.col("shipped_date").isNull())
        .select("shipment_id", "order_id")
        .join(held, "order_id", "left_semi")
    )
    return (
        open_shipments.join(lines_per_shipment(wh), "shipment_id", "left")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("open_shipments"),
             F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("open_units"))
    )


STATE_HISTORY_COLUMNS = [
    "shipment_id", "valid_from", "valid_to", "is_current", "authorized", "imported_date",
    "shipped_date", "is_backorder", "is_drop_ship", "is_cancelled", "is_hold", "is_temp_hold",
]


def shipment_state_history(wh: Warehouse) -> DataFrame:
    """Validity intervals of each shipment state version.

    Each version is valid from its updated_at to the next version's of the
    same shipment. The next version is found over the versions ordered by
    (shipment, updated_at) and split into ranges of that order, so a shipment
    with a very long history is spread over several tasks.
    """
    versions = wh.shipment.dropDuplicates(["shipment_id", "updated_at"]).select(
        *[c for c in SHIPMENT_STATE_COLUMNS if c != "order_id"]
    )
    sequenced = next_within_key(versions, "shipment_id", "updated_at", "valid_to")
    return sequenced.select(
        "shipment_id",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "authorized", "imported_date", "shipped_date", "is_backorder", "is_drop_ship",
        "is_cancelled", "is_hold", "is_temp_hold",
    )


def shipment_state_as_of(history: DataFrame, as_of) -> DataFrame:
    """Point-in-time states from the history: the version valid at `as_of` per shipment."""
    from shipwise.functions.columns import clock

    t = clock(as_of)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))



def merge_state_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """A history table with new change rows merged in.

    Shipments without new changes keep their rows untouched; for the others,
    the stored versions and the new ones are re-sequenced, which closes the
    prior current version at the first newer change.
    """
    from shipwise.sources.tables import Warehouse

    touched = changes.select("shipment_id").distinct()
    kept = history.join(touched, "shipment_id", "left_anti")
    stored = history.join(touched, "shipment_id", "left_semi").select(
        "shipment_id", F.col("valid_from").alias("updated_at"), "authorized", "imported_date",
        "shipped_date", "is_backorder", "is_drop_ship", "is_cancelled", "is_hold", "is_temp_hold",
        F.lit(None).cast("long").alias("order_id"),
    )
    fresh = changes.select(*stored.columns)
    redone = shipment_state_history(Warehouse.from_frames(changes.sparkSession, {
        "shipment": stored.unionByName(fresh)
    }))
    return kept.select(STATE_HISTORY_COLUMNS).unionByName(redone.select(STATE_HISTORY_COLUMNS))


def _history_schema():
    from shipwise.sources.tables import schema_of

    return schema_of(
        "shipment_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
        "authorized timestamp_ntz, imported_date timestamp_ntz, shipped_date timestamp_ntz, "
        "is_backorder int, is_drop_ship int, is_cancelled int, is_hold int, is_temp_hold int"
    )


HISTORY_SCHEMA = _history_schema()
