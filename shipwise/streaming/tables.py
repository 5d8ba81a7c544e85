"""Tables maintained by streams: one folder per micro-batch, merged when read.

A micro-batch writes its rows to `<table>/batch_id=<n>` with overwrite. If the
stream stops after the write but before the batch is committed to the stream
checkpoint, the batch replays with the same id and the same rows and simply
rewrites its own folder, so no change is lost or doubled. Readers merge the
folders with an associative rule (latest version per key, distinct rows,
sums of partial counts), which is what makes the order of arrival irrelevant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as its own folder of `table` (idempotent per batch id)."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batch(spark: SparkSession, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows one micro-batch wrote; none for the batch before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All batch folders of `table` (optionally only those before a batch id), as one frame."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", table).parquet(f"{table.rstrip('/')}/{BATCH_COLUMN}=*")
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < before)
    return df


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = 1) -> DataFrame:
    """A stream over the Parquet files arriving in `source`, oldest first.

    Without `files_per_batch`, all files that have arrived make one batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_available(writer, checkpoint: str):
    """Start a stream writer on everything available now and wait until it has processed it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
