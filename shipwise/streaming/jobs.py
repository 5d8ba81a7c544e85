"""Streaming ingest and state jobs over change feeds and event logs.

Every job reads a folder of arriving Parquet files as a stream, keeps its
progress in a checkpoint folder, and maintains a table that a matching
`read_*` function returns. Stopping a job and starting it again with the same
checkpoint resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.functions.columns import is_live_task
from shipwise.operators.shipments import SHIPMENT_STATE_COLUMNS, latest_versions
from shipwise.sources.tables import TABLE_SCHEMAS
from shipwise.streaming.tables import file_stream, read_batch, read_batches, run_available, write_batch

# shipment change feed -> current state


def shipment_state_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          files_per_batch: int | None = 1) -> None:
    """Upsert shipment changes into the current-state table.

    Each batch keeps only its newest change per shipment; the reader keeps the
    newest over all batches, so an older change arriving late never replaces a
    newer one and a repeated change has no effect.
    """
    changes = file_stream(spark, source, TABLE_SCHEMAS["shipment"], files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_versions(batch, "shipment_id", "updated_at"), table, batch_id)

    run_available(changes.writeStream.foreachBatch(upsert), checkpoint)


def read_shipment_state(spark: SparkSession, table: str) -> DataFrame:
    """The current-state table: the newest change per shipment over all batches."""
    rows = read_batches(spark, table, TABLE_SCHEMAS["shipment"]).drop("batch_id")
    return latest_versions(rows, "shipment_id", "updated_at").select(SHIPMENT_STATE_COLUMNS)


# keyed append-only ingest


def keyed_ingest(spark: SparkSession, name: str, key: str, source: str, table: str, checkpoint: str,
                 files_per_batch: int | None = 1) -> None:
    """Append rows of `name` whose `key` has not been seen before to the table at `table`.

    Spark's streaming deduplication keeps the seen keys in the checkpointed
    state store, and the Parquet file sink commits each batch's files in its
    own log, so a restart neither loses nor repeats a row.
    """
    rows = file_stream(spark, source, TABLE_SCHEMAS[name], files_per_batch)
    writer = rows.dropDuplicates([key]).writeStream.format("parquet").option("path", table).outputMode("append")
    run_available(writer, checkpoint)


def read_keyed(spark: SparkSession, name: str, table: str) -> DataFrame:
    """The committed rows of a keyed ingest table (files of failed batches are ignored)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table)


def order_line_stream_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                             files_per_batch: int | None = 1) -> None:
    """Ingest order lines into the line table keyed by order_sku_id."""
    keyed_ingest(spark, "order_line", "order_sku_id", source, table, checkpoint, files_per_batch)


def transaction_stream_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                              files_per_batch: int | None = 1) -> None:
    """Ingest task transactions into the clean event table keyed by id; late rows are kept."""
    keyed_ingest(spark, "inventory_transaction", "id", source, table, checkpoint, files_per_batch)


# latest transaction per live task


def latest_transaction_stream(spark: SparkSession, source: str, tasks: DataFrame, staff: DataFrame,
                              table: str, checkpoint: str, cfg: ReportConfig | None = None,
                              files_per_batch: int | None = 1) -> None:
    """Keep each live task's newest transaction by a known creator up to date.

    `tasks` (inventory_work_queue) and `staff` (administrators) are fixed
    lookups joined to each batch. A batch writes its best transaction per task;
    the reader keeps the highest id over all batches, so a late transaction
    with a higher id replaces the earlier choice and one with a lower id does not.
    """
    cfg = cfg or ReportConfig()
    live = tasks.where(
        is_live_task() & (F.col("quantity") > 0) & (F.col("sku") < F.lit(cfg.task_sku_below))
    ).select(F.col("id").alias("inventory_work_queue_id"))
    known = staff.select(F.col("id").alias("created_admin_id"))
    tx = file_stream(spark, source, TABLE_SCHEMAS["inventory_transaction"], files_per_batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        chosen = (
            batch.join(known, "created_admin_id", "left_semi")
            .join(live, "inventory_work_queue_id", "left_semi")
            .groupBy("inventory_work_queue_id")
            .agg(F.max("id").alias("transaction_id"),
                 F.max_by("completed_admin_id", "id").alias("completed_admin_id"))
            .select(F.col("inventory_work_queue_id").alias("task_id"), "transaction_id", "completed_admin_id")
        )
        write_batch(chosen, table, batch_id)

    run_available(tx.writeStream.foreachBatch(upsert), checkpoint)


def read_latest_transactions(spark: SparkSession, table: str) -> DataFrame:
    from shipwise.sources.tables import schema_of

    schema = schema_of("task_id bigint, transaction_id bigint, completed_admin_id bigint")
    rows = read_batches(spark, table, schema).drop("batch_id")
    return latest_versions(rows, "task_id", "transaction_id").select("task_id", "transaction_id", "completed_admin_id")


# export attempts -> per-shipment requeue state


def requeue_state_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_batch: int | None = 1) -> None:
    """Per shipment: attempts so far, whether an unprocessed requeue is open, last attempt.

    Exact repeats are removed by streaming deduplication over whole rows (seen
    rows live in the checkpointed state store), so each batch adds only new
    attempts; it writes its per-shipment partial state, and the reader adds
    the counts and combines the flags and times.
    """
    attempts = file_stream(spark, source, TABLE_SCHEMAS["exporting_shipments"], files_per_batch)
    distinct = attempts.dropDuplicates(["shipment_id", "requeue", "requeue_processed", "attempted_at"])

    def update(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("shipment_id").agg(
            F.count(F.lit(1)).alias("attempts"),
            F.bool_or(F.coalesce((F.col("requeue") == 1) & (F.col("requeue_processed") == 0), F.lit(False))).alias("open_requeue"),
            F.max("attempted_at").alias("last_attempt_at"),
        )
        write_batch(partial, table, batch_id)

    run_available(distinct.writeStream.foreachBatch(update), checkpoint)


def read_requeue_state(spark: SparkSession, table: str) -> DataFrame:
    from shipwise.sources.tables import schema_of

    schema = schema_of("shipment_id bigint, attempts bigint, open_requeue boolean, last_attempt_at timestamp_ntz")
    return read_batches(spark, table, schema).groupBy("shipment_id").agg(
        F.sum("attempts").cast("long").alias("attempts"),
        F.bool_or("open_requeue").alias("open_requeue"),
        F.max("last_attempt_at").alias("last_attempt_at"),
    )


# hourly transaction counts under an arrival watermark

_HOURLY_SCHEMA = "hour timestamp_ntz, transactions bigint, late_transactions bigint, max_created timestamp_ntz"


def transaction_hourly_watermark(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 delay_hours: int = 24, files_per_batch: int | None = 1) -> None:
    """Hourly counts of task transactions, each hour emitted once, as soon as it can't grow any more.

    A row's watermark is the greatest created_at among rows that arrived
    strictly before it (earlier batches, or earlier arrival times in the same
    batch) minus `delay_hours`; a row is late when created_at is below it.
    Streaming deduplication counts each id once, at its first arrival.

    A batch takes over the hours its forerunner left open and the greatest created_at seen, and
    adds its own rows. Hours that end at or below the new watermark go to `<table>/closed` with
    their final count; the others are left to the next batch in `<table>/open`, so no batch reads
    more than the last day's hours. Late rows are counted in `<table>/late`.
    """
    from shipwise.functions.running import global_running_max_before
    from shipwise.sources.tables import schema_of

    rows = file_stream(spark, source, TABLE_SCHEMAS["inventory_transaction"], files_per_batch)
    firsts = rows.dropDuplicates(["id"])
    delay = F.make_dt_interval(F.lit(0), F.lit(delay_hours))
    schema = schema_of(_HOURLY_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        before = read_batch(spark, f"{table}/open", schema, batch_id - 1)
        carried = before.select(F.max("max_created")).scalar()
        # greatest created_at of each arrival time in the batch, then of every earlier arrival
        # time (a range-partitioned prefix maximum, so the arrival times never meet in one task)
        arrivals = global_running_max_before(
            batch.groupBy("loaded_at").agg(F.max("created_at").alias("_m")),
            [F.col("loaded_at")], "_m", "_before",
        ).select("loaded_at", "_before")
        judged = batch.join(arrivals, "loaded_at").withColumn(
            "_mark", F.greatest(F.col("_before"), carried) - delay
        )
        late = F.coalesce(F.col("created_at") < F.col("_mark"), F.lit(False))
        counted = judged.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour")).agg(
            F.count(F.when(~late, 1)).alias("transactions"),
            F.count(F.when(late, 1)).alias("late_transactions"),
            F.max("created_at").alias("max_created"),
        )
        hourly = before.select(counted.columns).union(counted).groupBy("hour").agg(
            F.sum("transactions").alias("transactions"), F.sum("late_transactions").alias("late_transactions"),
            F.max("max_created").alias("max_created")).persist()
        reached = hourly.select(F.max("max_created")).scalar()
        closed = F.col("hour") + F.make_dt_interval(F.lit(0), F.lit(1)) <= reached - delay
        write_batch(hourly.where(closed & (F.col("transactions") > 0)).select("hour", "transactions"),
                    f"{table}/closed", batch_id)
        write_batch(hourly.where("late_transactions > 0").select("hour", "late_transactions"),
                    f"{table}/late", batch_id)
        # the row without an hour carries the watermark on; this folder comes last and marks the batch as whole
        carry = spark.range(1).select(F.lit(None).cast("timestamp_ntz").alias("hour"), F.lit(0).cast("long").alias(
            "transactions"), F.lit(0).cast("long").alias("late_transactions"), reached.alias("max_created"))
        still_open = hourly.where(~closed & (F.col("transactions") > 0)).withColumn("late_transactions", F.lit(0).cast("long"))
        write_batch(still_open.union(carry), f"{table}/open", batch_id)
        hourly.unpersist()

    run_available(firsts.writeStream.foreachBatch(update), checkpoint)


def read_closed_hours(spark: SparkSession, table: str) -> DataFrame:
    """The hours emitted so far, each once, with its final count of transactions that came in time."""
    from shipwise.sources.tables import schema_of

    return read_batches(spark, f"{table}/closed", schema_of("hour timestamp_ntz, transactions bigint")).drop("batch_id")


def read_hourly_watermark(spark: SparkSession, table: str) -> DataFrame:
    """Transactions and late ones of every hour that has any: closed hours, and open ones so far."""
    from shipwise.sources.tables import schema_of

    waiting = read_batches(spark, f"{table}/open", schema_of(_HOURLY_SCHEMA))
    last = waiting.select(F.max("batch_id")).scalar()
    late = read_batches(spark, f"{table}/late", schema_of("hour timestamp_ntz, late_transactions bigint"))
    none = F.lit(0).cast("long")
    parts = read_closed_hours(spark, table).select("hour", "transactions", none.alias("late_transactions")).union(
        waiting.where((F.col("batch_id") == last) & F.col("hour").isNotNull()).select("hour", "transactions", none)
    ).union(late.select("hour", none, "late_transactions"))
    return parts.groupBy("hour").agg(F.sum("transactions").alias("transactions"),
                                     F.sum("late_transactions").alias("late_transactions"))
