"""Running totals and maxima over a global order without gathering the rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut


def _ranged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    # range-partitioned and checkpointed, so every later read sees the same ranges
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))


def global_running_sum(df: DataFrame, order: Sequence[Column], value: str, out: str,
                       partitions: int | None = None) -> DataFrame:
    """Add `out`: the sum of `value` over all rows up to and including each row in `order`.

    The rows are range-partitioned on the order and checkpointed, so each range
    is a fixed partition. Each range computes its own running total with a
    window, and adds the total of every earlier range; the range totals are one
    row per partition, so that table is bounded by the partition count.
    """
    ranged = _ranged(df, order, partitions)
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_range_total"))
    offsets = totals.select(
        "_range",
        F.coalesce(
            F.sum("_range_total").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("_local", F.sum(value).over(within))
        .join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_range", "_local", "_offset")
    )


def global_running_max_before(df: DataFrame, order: Sequence[Column], value: str, out: str,
                              partitions: int | None = None) -> DataFrame:
    """Add `out`: the greatest `value` over all rows strictly before each row in `order`.

    `order` must be unique per row. NULL when no earlier row has a value.
    Built like `global_running_sum`: a window within each range plus the
    maximum of every earlier range, taken from a table of one row per range.
    """
    ranged = _ranged(df, order, partitions)
    maxima = ranged.groupBy("_range").agg(F.max(value).alias("_range_max"))
    offsets = maxima.select(
        "_range",
        F.max("_range_max").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_local", F.max(value).over(within))
        .join(F.broadcast(offsets), "_range")
        .withColumn(out, F.greatest("_local", "_offset"))
        .drop("_range", "_local", "_offset")
    )


def next_within_key(df: DataFrame, key: str, order: str, out: str,
                    partitions: int | None = None) -> DataFrame:
    """Add `out`: the `order` value of the next row with the same `key` (NULL keys alike).

    `(key, order)` must be unique per row. The rows are range-partitioned on
    `(key, order)`, so one key with a great many rows spreads over several
    ranges instead of landing in one task. Each range finds the next row with a
    window over its own rows; a range's last row looks up the first row of the
    next non-empty range, taken from a table of one row per range.
    """
    ranged = _ranged(df, [F.col(key), F.col(order)], partitions)
    firsts = ranged.groupBy("_range").agg(F.min(F.struct(key, order)).alias("_first"))
    following = firsts.select(
        "_range", F.lead("_first").over(Window.orderBy("_range")).alias("_following")
    )
    within = Window.partitionBy("_range").orderBy(key, order)
    nxt = F.coalesce(F.col("_lead"), F.col("_following"))
    return (
        ranged.withColumn("_lead", F.lead(F.struct(key, order)).over(within))
        .join(F.broadcast(following), "_range")
        .withColumn(out, F.when(nxt[key].eqNullSafe(F.col(key)), nxt[order]))
        .drop("_range", "_lead", "_following")
    )


def running_within(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                   partitions: int | None = None) -> DataFrame:
    """Add `before_<value>` for each of `values`: its sum over earlier rows with the same `key`.

    `order` must be unique per row within a key; NULL values count 0. The rows are split into
    ranges of (key, order), so a key with a great many rows spreads over several tasks. A range
    goes on from the sums of its first key in earlier ranges, taken from one row per range.
    """
    ranged = _ranged(df, [F.col(key), *(F.col(c) for c in order)], partitions)
    ends = ranged.groupBy("_range").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    through = Window.partitionBy("_last").orderBy("_range")
    tails = (
        ranged.join(F.broadcast(ends), "_range").where(F.col(key) == F.col("_last"))
        .groupBy("_range", "_first", "_last").agg(*[F.sum(v).alias(f"_{v}") for v in values])
        .select("_range", "_first", "_last", *[F.sum(f"_{v}").over(through).alias(f"_{v}") for v in values])
    )
    previous = Window.orderBy("_range")
    offsets = tails.select("_range", "_first", *[
        F.when(F.lag("_last").over(previous) == F.col("_first"), F.lag(f"_{v}").over(previous)).alias(f"_{v}")
        for v in values])
    within = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    def before(value: str) -> Column:
        carried = F.when(F.col(key) == F.col("_first"), F.col(f"_{value}"))
        local = F.sum(value).over(within)
        return (F.coalesce(local, F.lit(0)) + F.coalesce(carried, F.lit(0))).cast("long").alias(f"before_{value}")

    return ranged.join(F.broadcast(offsets), "_range").select(*df.columns, *[before(v) for v in values])
