"""Product demand: daily units, ABC classes, cover, popular products and pairs, forecasts."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.config import ReportConfig
from shipwise.functions.columns import clock, elapsed_micros, elapsed_seconds
from shipwise.functions.lineage import cut
from shipwise.functions.running import global_running_sum
from shipwise.operators.shipments import distinct_lines, lines_among
from shipwise.operators.stock import available_units, site_stock
from shipwise.sources.tables import Warehouse


def lines_between(wh: Warehouse, cfg: ReportConfig, days: int) -> DataFrame:
    """Distinct lines created in [as_of - days, as_of).

    Repeated rows are copies, so the dates cut the scan before repeats are removed.
    """
    return wh.order_line.where(
        (F.col("created_at") >= clock(cfg.as_of - timedelta(days=days)))
        & (F.col("created_at") < clock(cfg.as_of))
    ).dropDuplicates(["order_sku_id"])


def daily_sku_demand(wh: Warehouse) -> DataFrame:
    """Units and lines ordered per product per day."""
    return (
        distinct_lines(wh)
        .groupBy(F.to_date("created_at").alias("day"), "sku")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )


def abc_classification(wh: Warehouse, cfg: ReportConfig, days: int = 90,
                       a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """A, B or C class of every product by its cumulative share of recent units.

    Products are ranked by units (descending, then SKU); the cumulative share
    is computed with a distributed running total, never in a single task.
    """
    units = (
        lines_between(wh, cfg, days).where(F.col("quantity") > 0)
        .groupBy("sku").agg(F.sum("quantity").alias("units"))
        .where(F.col("units") > 0)
    )
    total = units.select(F.sum("units")).scalar()
    order = [F.col("units").desc(), F.col("sku").asc()]
    running = global_running_sum(units, order, "units", "_cum")
    share = F.col("_cum") / total
    return running.select(
        "sku", "units", share.alias("cum_share"),
        F.when(share <= a_share, "A").when(share <= b_share, "B").otherwise("C").alias("abc_class"),
    )


def days_of_cover(wh: Warehouse, cfg: ReportConfig, days: int = 28) -> DataFrame:
    """Days each product's site stock lasts at its recent average daily demand."""
    demand = lines_between(wh, cfg, days).groupBy("sku").agg(F.sum("quantity").alias("_units"))
    sites = site_stock(wh, cfg).select("sku", available_units(cfg).cast("long").alias("available_units"))
    daily = (F.coalesce(F.col("_units"), F.lit(0)) / F.lit(float(days)))
    return sites.join(demand, "sku", "left").select(
        "sku", "available_units", daily.alias("daily_demand"),
        F.when(daily != 0, F.col("available_units") / daily).alias("days_of_cover"),
    )


def approx_distinct_skus_by_day(wh: Warehouse) -> DataFrame:
    """Distinct products ordered per day, for dashboards over large line volumes.

    Counted exactly in two partial aggregates, (day, sku) pairs then days. A
    HyperLogLog sketch was measured and rejected: on days with a handful of
    products two of them can share a register, which misses the per-day error
    bound (13 counted for 14 on one test day), while the pair aggregate ships
    at most one row per (task, day, product) and so scales the same way.
    """
    pairs = wh.order_line.select(F.to_date("created_at").alias("day"), "sku").where(F.col("sku").isNotNull()).distinct()
    days = wh.order_line.select(F.to_date("created_at").alias("day")).distinct()
    counts = pairs.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("approx_distinct_skus"))
    return days.join(counts, "day", "left").select(
        "day", F.coalesce("approx_distinct_skus", F.lit(0.0)).alias("approx_distinct_skus")
    )


def approx_queue_age_quantiles(wh: Warehouse, cfg: ReportConfig, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile age of open unexported shipments per queue."""
    from shipwise.operators.operations import open_unexported

    ages = (
        wh.exporting_flags.where(F.col("work_type_id").isNotNull())
        .select("work_type_id", "shipment_id").distinct()
        .join(open_unexported(wh).where(F.col("authorized").isNotNull()), "shipment_id")
        .select("work_type_id",
                (elapsed_micros(F.col("authorized"), clock(cfg.as_of)) / F.lit(86400e6)).alias("age"))
    )
    q = F.percentile_approx("age", [0.5, 0.9, 0.99], accuracy)
    return ages.groupBy("work_type_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "work_type_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_skus(wh: Warehouse, min_share: float = 0.01) -> DataFrame:
    """Products on at least `min_share` of all order lines.

    Counted exactly in one aggregation pass with map-side combining, which
    meets the approximate contract with zero error; the line total is a
    scalar subquery, not a join.
    """
    lines = distinct_lines(wh).select("sku")
    n = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("sku").agg(F.count(F.lit(1)).cast("double").alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= F.lit(min_share) * n).select(
        "sku", "approx_lines", (F.col("approx_lines") / n).alias("share")
    )


_PAIR_SCHEMA = T.StructType([
    T.StructField("pair", T.LongType()),
    T.StructField("shipments", T.LongType()),
])


def _count_pairs(batches, n_items: int):
    """Co-occurrence counts of item pairs over the baskets of one partition.

    Each basket's pairs are coded as a * n_items + b (a < b) and counted with
    numpy per Arrow batch; the partition emits one row per distinct pair.
    """
    acc = None
    for batch in batches:
        codes = []
        for items in batch["items"]:
            idx = np.unique(np.asarray(items, dtype=np.int64))
            if idx.size >= 2:
                a, b = np.triu_indices(idx.size, k=1)
                codes.append(idx[a] * n_items + idx[b])
        if codes:
            pairs, counts = np.unique(np.concatenate(codes), return_counts=True)
            part = pd.Series(counts, index=pairs)
            acc = part if acc is None else acc.add(part, fill_value=0)
    if acc is not None:
        yield pd.DataFrame({"pair": acc.index.to_numpy(dtype="int64"),
                            "shipments": acc.to_numpy(dtype="int64")})


def frequent_sku_pairs(wh: Warehouse, min_share: float = 0.002, min_count: int = 2) -> DataFrame:
    """Pairs of products shipped together in at least max(min_count, min_share x shipments).

    A pair can only be that frequent if both products are, so baskets are first
    cut to frequent products. Their number is bounded: it cannot exceed the
    number of (shipment, product) rows divided by the threshold, i.e. the mean
    basket size over `min_share`. Each task then counts the pairs of its own
    baskets into one table of partial counts, and a shuffle sums them; no row
    per pair per shipment is ever produced.
    """
    baskets = wh.order_line.select("shipment_id", "sku").distinct()
    shipments = wh.order_line.select(F.count_distinct("shipment_id")).scalar()
    threshold = F.greatest(F.lit(float(min_count)), F.lit(min_share) * shipments)
    support = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("support"))
    frequent = support.where(F.col("support") >= threshold).select("sku")
    # products numbered 0.. in sku order by a range-split running count
    counted = global_running_sum(frequent.withColumn("_one", F.lit(1)), [F.col("sku")], "_one", "_n")
    indexed = cut(counted.select("sku", (F.col("_n") - 1).cast("long").alias("item")))
    n_items = indexed.count()
    if n_items < 2:
        return baskets.sparkSession.createDataFrame([], "sku_a bigint, sku_b bigint, shipments bigint")
    per_basket = (
        baskets.join(indexed, "sku")
        .groupBy("shipment_id").agg(F.collect_list("item").alias("items"))
        .where(F.size("items") >= 2)
        .select("items")
    )
    partial = per_basket.mapInPandas(lambda it: _count_pairs(it, n_items), _PAIR_SCHEMA)
    pairs = partial.groupBy("pair").agg(F.sum("shipments").alias("shipments")).where(
        F.col("shipments") >= threshold
    )
    a = indexed.select(F.col("item").alias("_a"), F.col("sku").alias("sku_a"))
    b = indexed.select(F.col("item").alias("_b"), F.col("sku").alias("sku_b"))
    return (
        pairs.select((F.col("pair") / n_items).cast("long").alias("_a"), (F.col("pair") % n_items).alias("_b"),
                     F.col("shipments").cast("long").alias("shipments"))
        .join(a, "_a")
        .join(b, "_b")
        .select("sku_a", "sku_b", "shipments")
    )


def weekly_units(lines: DataFrame, start: datetime, weeks: int) -> DataFrame:
    """Per product of `lines`: units in each of the `weeks` weeks from `start`, and its first line's time.

    `weekly` holds one number for each week, 0 without lines. Lines before `start` count
    for `first_line` only.
    """
    rows = lines.select(
        "sku", "created_at", F.coalesce("quantity", F.lit(0)).alias("quantity"),
        F.greatest(F.floor(elapsed_seconds(clock(start), F.col("created_at")) / F.lit(7 * 86400)), F.lit(-1))
        .cast("int").alias("week"),
    )
    per_week = rows.groupBy("sku", "week").agg(F.sum("quantity").alias("units"), F.min("created_at").alias("first"))
    # a product has one row a week at most
    per_sku = per_week.groupBy("sku").agg(
        F.min("first").alias("first_line"), F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("_m"))
    units = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)),
                        lambda w: F.coalesce(F.col("_m")[w], F.lit(0)).cast("double"))
    return per_sku.select("sku", "first_line", units.alias("weekly"))


def smoothed(series: F.Column, alpha: float) -> F.Column:
    """Exponential smoothing of an array, oldest first, which starts from its first number."""
    return F.aggregate(
        F.slice(series, F.lit(2), F.size(series)), F.get(series, F.lit(0)),
        lambda level, x: F.lit(alpha) * x + F.lit(1 - alpha) * level,
    )


def demand_forecast_backtest(wh: Warehouse, first_week: datetime, tests: int = 8, weeks: int = 8,
                             alpha: float = 0.3) -> DataFrame:
    """The demand forecast on past weeks it hasn't seen, beside repeating the week before.

    One row per tested week and product ordered before that week. Each forecast reads the
    `weeks` weeks before its own, so later lines can't change it.
    """
    end = first_week + timedelta(days=7 * tests)
    lines = wh.order_line.where(F.col("created_at") < clock(end)).dropDuplicates(["order_sku_id"])
    series = weekly_units(lines, first_week - timedelta(days=7 * weeks), weeks + tests)
    rows = series.select("*", F.explode(F.sequence(F.lit(0), F.lit(tests - 1))).alias("_t"))
    rows = rows.withColumn("week_start", F.date_add(F.lit(first_week.date()), F.col("_t") * 7))
    past = F.slice("weekly", F.col("_t") + 1, F.lit(weeks))
    return rows.where(F.col("first_line") < F.col("week_start").cast("timestamp_ntz")).select(
        "week_start", "sku",
        F.get("weekly", F.col("_t") + weeks).cast("long").alias("actual_units"),
        F.get("weekly", F.col("_t") + weeks - 1).cast("long").alias("last_week_units"),
        F.greatest(smoothed(past, alpha), F.lit(0.0)).alias("forecast_units"),
    )


def sku_demand_forecast(wh: Warehouse, cfg: ReportConfig, weeks: int = 8, alpha: float = 0.3) -> DataFrame:
    """Next-week units per product, and which sites hold enough stock to meet it.

    The forecast is simple exponential smoothing over the last `weeks` full
    weeks (oldest first, missing weeks as 0), seeded with the oldest week:
    level = alpha x week + (1 - alpha) x level. Back-ordered units on open
    shipments are added as known demand. Each product's series is one short
    array, so the smoothing is a column expression, not a Python loop.
    """
    from shipwise.operators.decisions import open_shipments

    series = weekly_units(lines_between(wh, cfg, 7 * weeks), cfg.as_of - timedelta(days=7 * weeks), weeks)
    forecast = series.select("sku", F.greatest(smoothed(F.col("weekly"), alpha), F.lit(0.0)).alias("forecast_units"),
                             F.get("weekly", F.lit(weeks - 1)).alias("last_week_units"))
    backordered = (
        lines_among(wh, open_shipments(wh).where(F.col("is_backorder") == 1))
        .groupBy("sku").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("backorder_units"))
    )
    sites = site_stock(wh, cfg)
    joined = (
        forecast.join(backordered, "sku", "full")
        .join(sites, "sku", "left")
        .select(
            "sku",
            F.coalesce("forecast_units", F.lit(0.0)).alias("forecast_units"),
            F.coalesce("last_week_units", F.lit(0.0)).alias("last_week_units"),
            F.coalesce("backorder_units", F.lit(0)).cast("long").alias("backorder_units"),
            *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in cfg.site_names],
        )
    )
    need = F.col("forecast_units") + F.col("backorder_units")
    return joined.select(
        "*",
        need.alias("units_needed"),
        F.filter(
            F.array(*[F.when((F.col(n) >= need) & (F.col(n) > 0), F.lit(n)) for n in cfg.site_names]), lambda x: x.isNotNull()
        ).alias("sites_covering"),
    )
