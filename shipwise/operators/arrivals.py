"""How likely it is that a container move under way arrives soon."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.functions.columns import clock, elapsed_micros, is_move_task
from shipwise.sources.tables import Warehouse

_MICROS_PER_STEP = 12 * 3_600_000_000


def move_arrival_forecast(wh: Warehouse, cfg: ReportConfig, clocks: Sequence[datetime], days: int = 3) -> DataFrame:
    """Per time in `clocks` and move then under way: the chance that it arrives within `days`.

    The chance follows from how long earlier moves took, in steps of half a day of their age: of
    those still under way at an age, which share arrived in the next step? Moves that haven't
    arrived yet count as under way for as long as they have been, so slow ones aren't left out.
    Only what was known at the time is used. `arrived` tells what came of it, and is NULL for the
    last time, whose days aren't over.
    """
    at = F.explode(F.array(*[clock(c) for c in clocks]))
    tasks = wh.inventory_work_queue.where(is_move_task(cfg.move_work_types)).select(
        "id", "started_date", "completed_date", "cancelled_date", at.alias("forecast_at")
    ).where(F.col("started_date") <= F.col("forecast_at"))

    def known(end: str) -> F.Column:
        return F.when(F.col(end) <= F.col("forecast_at"), F.col(end))

    until = F.coalesce(F.least(known("completed_date"), known("cancelled_date")), F.col("forecast_at"))
    step = F.greatest(F.floor(elapsed_micros(F.col("started_date"), until) / _MICROS_PER_STEP), F.lit(0))
    tasks = tasks.select("id", "forecast_at", "completed_date", step.alias("step"),
                         known("completed_date").isNotNull().alias("done"),
                         (known("completed_date").isNull() & known("cancelled_date").isNull()).alias("under_way"))

    # one row per time and age: a table no longer than the calendar
    ages = tasks.groupBy("forecast_at", "step").agg(
        F.count("*").alias("ended"), F.count(F.when(F.col("done"), 1)).alias("arrived"))
    oldest_first = Window.partitionBy("forecast_at").orderBy(F.desc("step"))
    stays = F.log(F.greatest(1 - F.col("arrived") / F.sum("ended").over(oldest_first), F.lit(1e-9)))
    ahead = Window.partitionBy("forecast_at").orderBy("step").rangeBetween(0, 2 * days - 1)
    chances = ages.select("forecast_at", "step", stays.alias("stays")).select(
        "forecast_at", "step", (1 - F.exp(F.sum("stays").over(ahead))).alias("chance"))

    soon = F.col("forecast_at") + F.make_dt_interval(F.lit(days))
    arrived = F.when(F.col("forecast_at") < clock(max(clocks)), F.coalesce(F.col("completed_date") <= soon, F.lit(False)))
    return tasks.where("under_way").join(F.broadcast(chances), ["forecast_at", "step"]).select(
        "forecast_at", F.col("id").alias("task_id"), "chance", arrived.alias("arrived"))


def weekly_clocks(last: datetime, weeks: int = 9) -> list[datetime]:
    """`weeks` times seven days apart, ending at `last`."""
    return [last - timedelta(days=7 * i) for i in reversed(range(weeks))]
