"""Order status, queue backlog, replenishment, past queues and arrival forecasts."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shipwise.config import ReportConfig
from shipwise.operators import arrivals, history, replenishment
from shipwise.plans import analytics_jobs
from shipwise.reference_sql import reference_sql
from shipwise.sources import sinks
from shipwise.sources.tables import Warehouse
from tests.builders import AS_OF, SHIPMENT, SKU, base_rows, build
from tests.conftest import assert_same_rows, data_dir, duck

CFG = ReportConfig(as_of=AS_OF)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["order_status", "queue_backlog_by_day", "replenishment_moves"])
def test_matches_sql(spark, name, folder):
    assert_same_rows(getattr(analytics_jobs, name)(spark, data_dir(folder)), duck(folder), reference_sql(name))


def test_smallest_reserve_bins_are_emptied_first(spark):
    rows = base_rows()
    rows["sku"][0]["sls_max_3_day"] = 10
    bins = [(1, 1, 3), (2, 1, 4), (3, 2, 6), (4, 3, 1), (5, 4, 1), (6, 2, 9)]  # bin 2 has no address
    rows["inventory_summary"] = [dict(id=i, sku=SKU, quantity=n, location_type_id=kind, container_key=f"C{i}")
                                 for i, kind, n in bins]
    rows["wh_storage_unit"] = [dict(id=9, inventory_summary_id=1, loc1="A-1"), dict(id=8, inventory_summary_id=1, loc1="B")]
    got = replenishment.replenishment_moves(build(spark, rows), CFG).collect()
    assert {r.inventory_summary_id: r.units for r in got} == {4: 1, 5: 1, 3: 5}


def test_later_rows_change_no_earlier_day(spark):
    rows, days = base_rows(), [AS_OF - timedelta(days=n) for n in (3, 2, 1, 0)]
    before = Counter(map(tuple, history.queue_as_it_stood(build(spark, rows), CFG, days).collect()))
    assert len(before) == 4
    later = AS_OF - timedelta(days=1, hours=1)
    rows["shipment"].append(rows["shipment"][0] | {"imported_date": later, "updated_at": later})
    rows["exporting_flags"].append(rows["exporting_flags"][0] | {"flagged_at": AS_OF + timedelta(days=1), "is_gb": 1})
    rows["proship_shipment_lookup"].append(rows["proship_shipment_lookup"][0] | {
        "requested_ship_method": "AIR", "quoted_at": AS_OF - timedelta(days=2, hours=1)})
    wh = build(spark, rows)
    after = history.queue_as_it_stood(wh, CFG, days).collect()
    assert {tuple(r) for r in after if r.snapshot_date == days[0].date()} <= before.keys()
    assert Counter(r.snapshot_date for r in after) == {days[0].date(): 1, days[1].date(): 2}
    changes = history.queue_changes(wh, CFG, days).collect()
    assert sorted((r.snapshot_date, r.requested_ship_method, r.copies_before, r.copies_now) for r in changes) == [
        (days[1].date(), "AIR", 0, 1), (days[2].date(), "AIR", 1, 0), (days[2].date(), "GROUND", 1, 0)]
    assert all(r.shipment_id == SHIPMENT for r in changes)


def test_changes_turn_one_day_into_the_next(spark):
    wh = Warehouse(spark, data_dir("odd"))
    days = [AS_OF - timedelta(days=n) for n in (2, 1, 0)]
    queues = {d.date(): Counter() for d in days}
    for r in history.queue_as_it_stood(wh, CFG, days).collect():
        queues[r.snapshot_date][tuple(v for k, v in r.asDict().items() if k not in ("snapshot_date", "age_in_days"))] += 1
    changes = history.queue_changes(wh, CFG, days).collect()
    for day in days[1:]:
        queue = Counter(queues[day.date() - timedelta(days=1)])
        for r in changes:
            if r.snapshot_date == day.date():
                assert queue[tuple(r)[1:-2]] == r.copies_before
                queue[tuple(r)[1:-2]] = r.copies_now
        assert +queue == queues[day.date()]


def test_arrival_forecast_uses_only_what_was_known_and_beats_a_constant(spark):
    wh = Warehouse(spark, data_dir("sf0.1"))
    clocks = arrivals.weekly_clocks(AS_OF)
    got = arrivals.move_arrival_forecast(wh, CFG, clocks).toPandas()
    assert got.chance.between(0, 1).all() and got[got.forecast_at == AS_OF].arrived.isna().all()
    past = got[got.forecast_at < AS_OF]
    arrived = past.arrived.astype(float)
    assert ((past.chance - arrived) ** 2).sum() < 0.9 * ((arrived.mean() - arrived) ** 2).sum()
    at = clocks[3]
    cut = F.lit(at).cast("timestamp_ntz")
    known = wh.inventory_work_queue.where(F.col("started_date") <= cut).withColumns(
        {c: F.when(F.col(c) <= cut, F.col(c)) for c in ("completed_date", "cancelled_date")})
    alone = arrivals.move_arrival_forecast(Warehouse(spark, "", {"inventory_work_queue": known}), CFG, [at]).toPandas()
    then = got[got.forecast_at == at].set_index("task_id").chance
    assert len(alone) == len(then) and (alone.set_index("task_id").chance - then).abs().max() < 1e-12


def test_a_rerun_that_fails_leaves_the_written_days(spark, tmp_path):
    path, days = str(tmp_path / "dated"), [datetime(2025, 10, 30), datetime(2025, 10, 31)]
    rows = spark.range(6).select("id", F.date_add(F.lit(days[0].date()), (F.col("id") % 2).cast("int")).alias("day"))
    sinks.write_partitions(rows, path, "day", days)
    # half of the rows are computed before the fault
    faulty = rows.repartition(2, "day").withColumn("id", F.when(F.col("id") < 5, F.col("id")).otherwise(
        F.raise_error(F.lit("made up for the test")).cast("long")))
    with pytest.raises(Exception, match="made up for the test"):
        sinks.write_partitions(faulty, path, "day", days)
    with pytest.raises(Exception, match="made up for the test"):
        sinks.write_dated(faulty.drop("day"), path, "day", days[0])
    read = [sorted(r.id for r in sinks.read_dated(spark, path, "day", d).collect()) for d in days]
    assert read == [[0, 2, 4], [1, 3, 5]]
    sinks.write_partitions(rows.where("id = 1"), path, "day", days)
    assert [sinks.read_dated(spark, path, "day", d).count() for d in days] == [0, 1]
