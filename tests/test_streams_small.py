"""Stream jobs on made-up arrival files: repeats, out-of-order changes and restarts."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from shipwise.sources.tables import TABLE_SCHEMAS
from shipwise.streaming import jobs


def _land(spark, folder, i, name, rows):
    schema = TABLE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/arrival={i:03d}")


def test_shipment_state_ignores_older_and_repeated_changes(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    land, table, ckpt = f"{base}/in", f"{base}/table", f"{base}/ckpt"
    t0 = datetime(2025, 10, 1)
    new = dict(shipment_id=1, order_id=1, shipped_date=t0 + timedelta(days=2), updated_at=t0 + timedelta(days=2))
    old = dict(shipment_id=1, order_id=1, updated_at=t0)
    other = dict(shipment_id=2, order_id=2, updated_at=t0)
    _land(spark, land, 0, "shipment", [new, other])
    jobs.shipment_state_stream(spark, f"{land}/arrival=*", table, ckpt)
    _land(spark, land, 1, "shipment", [old, new])  # an older change arriving late, and a repeat
    jobs.shipment_state_stream(spark, f"{land}/arrival=*", table, ckpt)  # restart from the checkpoint
    got = {r.shipment_id: r.updated_at for r in jobs.read_shipment_state(spark, table).collect()}
    assert got == {1: t0 + timedelta(days=2), 2: t0}


def test_keyed_ingest_adds_each_key_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    land, table, ckpt = f"{base}/in", f"{base}/table", f"{base}/ckpt"
    t = datetime(2025, 10, 1)
    line = lambda i: dict(order_sku_id=i, order_id=1, shipment_id=1, sku=5, quantity=1, created_at=t)
    _land(spark, land, 0, "order_line", [line(1), line(2), line(2)])
    jobs.order_line_stream_ingest(spark, f"{land}/arrival=*", table, ckpt)
    _land(spark, land, 1, "order_line", [line(2), line(3)])
    jobs.order_line_stream_ingest(spark, f"{land}/arrival=*", table, ckpt)
    jobs.order_line_stream_ingest(spark, f"{land}/arrival=*", table, ckpt)  # nothing new: no change
    ids = sorted(r.order_sku_id for r in jobs.read_keyed(spark, "order_line", table).collect())
    assert ids == [1, 2, 3]


def test_hourly_watermark_counts_late_rows(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    land, table, ckpt = f"{base}/in", f"{base}/table", f"{base}/ckpt"
    t = datetime(2025, 10, 10, 12)
    tx = lambda i, created, loaded: dict(id=i, inventory_work_queue_id=1, created_at=created, loaded_at=loaded)
    _land(spark, land, 0, "inventory_transaction", [tx(1, t, t), tx(2, t + timedelta(days=3), t + timedelta(days=3))])
    jobs.transaction_hourly_watermark(spark, f"{land}/arrival=*", table, ckpt)
    # id 3 was created two days before the newest row seen: late; id 4 within a day: on time; id 1 again: ignored
    _land(spark, land, 1, "inventory_transaction", [
        tx(3, t + timedelta(days=1), t + timedelta(days=4)),
        tx(4, t + timedelta(days=2, hours=1), t + timedelta(days=4)),
        tx(1, t, t),
    ])
    jobs.transaction_hourly_watermark(spark, f"{land}/arrival=*", table, ckpt)
    got = {r.hour: (r.transactions, r.late_transactions) for r in jobs.read_hourly_watermark(spark, table).collect()}
    assert got == {
        t: (1, 0),
        t + timedelta(days=3): (1, 0),
        t + timedelta(days=1): (0, 1),
        t + timedelta(days=2, hours=1): (1, 0),
    }


def test_each_hour_is_emitted_once_after_it_closes(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    land, table, ckpt = f"{base}/in", f"{base}/table", f"{base}/ckpt"
    t = datetime(2025, 10, 10, 12)
    arrivals = [  # id, hours after t
        [(1, 0), (2, 0.5), (3, 2)],
        [(4, 1), (5, 25)],  # a day past hour 0, which closes with two; hour 1 is still open
        [(6, 0), (7, 1), (8, 40)],  # id 6 is late; ids 4 and 7 make up hour 1
    ]
    emitted = []
    for i, rows in enumerate(arrivals):
        _land(spark, land, i, "inventory_transaction", [
            dict(id=n, inventory_work_queue_id=1, created_at=t + timedelta(hours=h), loaded_at=t + timedelta(days=i + 5))
            for n, h in rows])
        jobs.transaction_hourly_watermark(spark, f"{land}/arrival=*", table, ckpt)  # each call is a restart
        emitted.append(sorted(((r.hour - t).seconds // 3600, r.transactions)
                              for r in jobs.read_closed_hours(spark, table).collect()))
    assert emitted == [[], [(0, 2)], [(0, 2), (1, 2), (2, 1)]]
    total = {(r.hour - t) / timedelta(hours=1): (r.transactions, r.late_transactions)
             for r in jobs.read_hourly_watermark(spark, table).collect()}
    assert total == {0: (2, 1), 1: (2, 0), 2: (1, 0), 25: (1, 0), 40: (1, 0)}


def test_all_arrived_files_can_make_one_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    land, table, ckpt = f"{base}/in", f"{base}/table", f"{base}/ckpt"
    t = datetime(2025, 10, 1)
    for i in range(3):
        _land(spark, land, i, "shipment", [dict(shipment_id=i, order_id=1, updated_at=t)])
    jobs.shipment_state_stream(spark, f"{land}/arrival=*", table, ckpt, files_per_batch=None)
    batches = spark.read.parquet(table).select("batch_id", "shipment_id").collect()
    assert sorted(map(tuple, batches)) == [(0, 0), (0, 1), (0, 2)]
