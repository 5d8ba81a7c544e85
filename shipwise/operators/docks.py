"""Stock in motion: live move tasks, their latest transactions, and dock figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.functions.columns import is_live_task, is_move_task
from shipwise.sources.tables import Warehouse


def live_move_tasks(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Container tasks under way that move stock: the population behind all dock figures."""
    return wh.inventory_work_queue.where(
        is_live_task() & is_move_task(cfg.move_work_types)
    ).select(
        F.col("id").alias("task_id"), "container_key", "sku", "quantity",
        "work_type_id", "end_location", "started_date",
    )


def known_staff(wh: Warehouse) -> DataFrame:
    return wh.administrators.select("id")


def latest_task_transaction(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Per live task, the newest transaction created by a known staff member.

    The creator test comes before the choice, so a newer transaction by an
    unknown creator is passed over; the chosen one's completer is kept even
    when NULL. Repeated transaction rows are copies, which leave both the
    maximum and its completer unchanged, so no deduplication pass is needed.
    """
    tasks = wh.inventory_work_queue.where(
        is_live_task() & (F.col("quantity") > 0) & (F.col("sku") < F.lit(cfg.task_sku_below))
    ).select(F.col("id").alias("inventory_work_queue_id"))
    staff = known_staff(wh).withColumnRenamed("id", "created_admin_id")
    tx = (
        wh.inventory_transaction.select("id", "inventory_work_queue_id", "created_admin_id",
                                        "completed_admin_id")
        .join(staff, "created_admin_id", "left_semi")
        .join(tasks, "inventory_work_queue_id", "left_semi")
    )
    return tx.groupBy("inventory_work_queue_id").agg(
        F.max("id").alias("transaction_id"),
        F.max_by("completed_admin_id", "id").alias("completed_admin_id"),
    ).select(F.col("inventory_work_queue_id").alias("task_id"), "transaction_id", "completed_admin_id")


def dock_pallets(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Units and pallet count per SKU for moving dock stock under the pallet dock nodes."""
    under_pallet_dock = wh.wh_storage_unit.where(
        F.col("parent_storage_unit_id").isin(list(cfg.pallet_parent_ids))
    ).select(F.col("inventory_summary_id").alias("id"))
    stock = (
        wh.inventory_summary.where(
            (F.col("location_type_id") == cfg.dock_location_type)
            & (F.col("loc_max_units") > 0)
            & (F.col("sku") < F.lit(cfg.dock_sku_below))
        )
        .join(under_pallet_dock, "id", "left_semi")
        .select("sku", "container_key", "quantity")
    )
    # a stock row counts once per task, so tasks are counted before they meet the stock
    tasks = live_move_tasks(wh, cfg).groupBy("container_key", "sku").agg(F.count(F.lit(1)).alias("tasks"))
    return (
        stock.join(tasks, ["container_key", "sku"])
        .groupBy("sku")
        .agg(F.sum(F.col("quantity") * F.col("tasks")).alias("units"), F.sum("tasks").alias("pallet_count"))
    )


def _among(df: DataFrame, skus: DataFrame | None) -> DataFrame:
    return df if skus is None else df.join(skus.select("sku"), "sku", "left_semi")


def addressed_stock_ids(wh: Warehouse) -> DataFrame:
    """Stock rows that a storage unit with an address holds."""
    return wh.wh_storage_unit.where(
        F.col("loc1").isNotNull() & (F.col("loc1") != "")
    ).select(F.col("inventory_summary_id").alias("id"))


def pick_locations(wh: Warehouse, cfg: ReportConfig, skus: DataFrame | None = None) -> DataFrame:
    """Distinct addressed pick-bin entries of catalogued SKUs."""
    return (
        _among(wh.inventory_summary, skus).where(F.col("location_type_id").isin(list(cfg.pick_location_types)))
        .join(wh.sku.select("sku"), "sku", "left_semi")
        .join(addressed_stock_ids(wh), "id", "left_semi")
        .select("location_type_id", "sku", "container_key", "quantity")
        .distinct()
    )


def pick_weight(wh: Warehouse, cfg: ReportConfig, skus: DataFrame | None = None) -> DataFrame:
    """Per SKU with pick entries: max(1, type-A entries) x max(1, type-B entries).

    The source report joins each moving row to every pick entry of each pick
    type, repeating it by this factor; the weight carries that repetition.
    """
    first, second = cfg.pick_location_types
    counts = pick_locations(wh, cfg, skus).groupBy("sku").agg(
        F.count(F.when(F.col("location_type_id") == first, 1)).alias("_b1"),
        F.count(F.when(F.col("location_type_id") == second, 1)).alias("_b2"),
    )
    return counts.select(
        "sku", (F.greatest("_b1", F.lit(1)) * F.greatest("_b2", F.lit(1))).alias("weight")
    )


def moving_stock(wh: Warehouse, cfg: ReportConfig, skus: DataFrame | None = None) -> DataFrame:
    """One row per moving stock row and storage unit, with its number of qualifying tasks.

    Stock rows are dock-type, positive, below the virtual-SKU bound and in the
    product master; each storage unit holding them (with a parent outside the
    excluded nodes) names the dock through its parent; each live move task on
    the same (container, SKU) counts if its latest transaction was completed by
    known staff. Tasks are counted before they meet the stock.
    """
    stock = (
        _among(wh.inventory_summary, skus).where(
            (F.col("location_type_id") == cfg.dock_location_type)
            & (F.col("quantity") > 0)
            & (F.col("sku") < F.lit(cfg.dock_sku_below))
        )
        .join(wh.sku.select("sku"), "sku", "left_semi")
        .select("id", "sku", "container_key", "quantity")
    )
    holders = wh.wh_storage_unit.where(
        F.col("inventory_summary_id").isNotNull()
        & F.col("parent_storage_unit_id").isNotNull()
        & ~F.col("parent_storage_unit_id").isin(list(cfg.excluded_parent_ids))
    ).select(F.col("inventory_summary_id").alias("id"), F.col("parent_storage_unit_id").alias("parent_id"))
    parents = wh.wh_storage_unit.select(F.col("id").alias("parent_id"), F.col("name").alias("parent_name"))
    completed_by_staff = latest_task_transaction(wh, cfg).join(
        known_staff(wh).withColumnRenamed("id", "completed_admin_id"), "completed_admin_id", "left_semi"
    ).select("task_id")
    tasks = (
        live_move_tasks(wh, cfg)
        .join(completed_by_staff, "task_id", "left_semi")
        .groupBy("container_key", "sku").agg(F.count(F.lit(1)).alias("tasks"))
    )
    return (
        stock.join(tasks, ["container_key", "sku"])
        .join(holders, "id")
        .join(parents, "parent_id", "left")
        .select(
            F.coalesce("parent_name", F.lit(cfg.unnamed_dock)).alias("dock"),
            F.col("parent_id").alias("dock_id"),
            "sku",
            "container_key",
            F.col("quantity").alias("units"),
            "tasks",
            F.col("id").alias("stock_id"),
        )
    )


def weighted_moving_stock(wh: Warehouse, cfg: ReportConfig, skus: DataFrame | None = None) -> DataFrame:
    """Moving stock with its repetition factor as a column instead of repeated rows."""
    return moving_stock(wh, cfg, skus).join(pick_weight(wh, cfg, skus), "sku", "left").select(
        "dock", "dock_id", "sku", "units",
        (F.coalesce("weight", F.lit(1)) * F.col("tasks")).cast("long").alias("weight")
    )


def dock_units(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Real moving units per SKU in the configured dock buckets, zero-filled.

    `dock_stock` repeats units by pick bins and tasks, as the source report does. Here a
    stock row counts once in a bucket, however many storage units or tasks lead to it.
    """
    bucket_of = F.create_map(*[
        x for bucket, names in cfg.dock_buckets for name in names for x in (F.lit(name), F.lit(bucket))
    ])
    rows = moving_stock(wh, cfg).select("stock_id", "sku", "units", bucket_of[F.col("dock")].alias("bucket")).distinct()
    return rows.groupBy("sku").agg(*[
        F.coalesce(F.sum(F.when(F.col("bucket") == bucket, F.col("units"))), F.lit(0)).cast("long").alias(bucket)
        for bucket in cfg.bucket_names
    ])


#: So many copies of a row are made at a time.
COPIES_AT_ONCE = 1 << 16


def repeated(df: DataFrame, times: str) -> DataFrame:
    """Each row of `df` as often as its column `times` (1 or more) says, without that column.

    The copies of one product's rows can be most of the result. They are parted into blocks,
    which are dealt evenly to all tasks and only there turned into rows.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.floor((F.col(times) - 1) / COPIES_AT_ONCE)
    blocks = df.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), last))).withColumn(
        "_copies", F.least(F.lit(COPIES_AT_ONCE), F.col(times) - F.col("_block") * COPIES_AT_ONCE).cast("int"))
    return blocks.drop(times, "_block").repartition(tasks).withColumn(
        "_n", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_n", "_copies")


def dock_movements(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Stock in motion labelled with its dock, repeated as the source report repeats it.

    The result is the bag the report aggregates: each moving row appears
    weight times, so it grows with the product of a SKU's bin counts. Totals
    should use `dock_stock`, which multiplies instead.
    """
    return repeated(weighted_moving_stock(wh, cfg).select("dock", "sku", "units", "weight"), "weight")


def dock_stock(wh: Warehouse, cfg: ReportConfig, skus: DataFrame | None = None) -> DataFrame:
    """Moving units per SKU pivoted into the configured dock buckets, zero-filled.

    Units are multiplied by the repetition weight rather than exploded, so a
    SKU with many pick bins costs one row, not the product of its bin counts.
    """
    moving = weighted_moving_stock(wh, cfg, skus)
    sums = [
        F.coalesce(
            F.sum(F.when(F.col("dock").isin(list(names)), F.col("units") * F.col("weight"))),
            F.lit(0),
        ).cast("long").alias(bucket)
        for bucket, names in cfg.dock_buckets
    ]
    return moving.groupBy("sku").agg(*sums)


def normalized_name(col: F.Column) -> F.Column:
    """A dock name compared without case, outer spaces or repeated inner spaces."""
    return F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))


def unbucketed_dock_units(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Moving units the dock buckets leave out because no bucket lists the dock's exact name.

    The report matches dock names exactly, so a dock recorded as `dock 5` or
    `Dock 5 ` adds to no bucket. Each such dock is listed with the bucket its
    normalized name would match (NULL when none would), the products moving
    there and their units, counted with the report's repetition weight.
    """
    listed = [(bucket, name) for bucket, names in cfg.dock_buckets for name in names]
    exact = [name for _, name in listed]
    lookup = F.create_map(*[x for bucket, name in listed for x in (F.lit(name.upper()), F.lit(bucket))])
    moving = weighted_moving_stock(wh, cfg).where(~F.col("dock").isin(exact))
    return moving.groupBy("dock").agg(
        F.count_distinct("sku").alias("skus"),
        F.sum(F.col("units") * F.col("weight")).cast("long").alias("units"),
    ).select("dock", lookup[normalized_name(F.col("dock"))].alias("normalized_bucket"), "skus", "units")


def dock_stock_by_node(wh: Warehouse, cfg: ReportConfig) -> DataFrame:
    """Moving units per dock node, so docks that share a name are told apart.

    The report buckets docks by name; this keeps the parent node id the units
    sit under, the name the report sees (the unnamed-dock label when the node
    is missing or has no name) and the bucket that exact name falls in (NULL
    when none lists it). Units carry the report's repetition weight. Both sums
    are partial aggregates, and the distinct products of a busy dock are first
    combined per (dock, product), so one dock holding most moving stock is
    spread over many tasks.
    """
    bucket_of = F.create_map(*[
        x for bucket, names in cfg.dock_buckets for name in names for x in (F.lit(name), F.lit(bucket))
    ])
    return (
        weighted_moving_stock(wh, cfg)
        .groupBy("dock_id", "dock")
        .agg(F.count_distinct("sku").alias("skus"),
             F.sum(F.col("units") * F.col("weight")).cast("long").alias("units"))
        .select("dock_id", "dock", bucket_of[F.col("dock")].alias("bucket"), "skus", "units")
    )
