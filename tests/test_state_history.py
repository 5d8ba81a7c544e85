"""Shipment state history on hand-built change rows, against a brute-force sequencing."""

from __future__ import annotations

from datetime import datetime

from shipwise.operators import operations
from tests.builders import base_rows, build


def _change(shipment_id, when, hold=0):
    # made-up change-feed rows for the test
    return dict(shipment_id=shipment_id, order_id=1, authorized=datetime(2025, 1, 1), is_backorder=0,
                is_drop_ship=0, is_cancelled=0, is_hold=hold, is_temp_hold=0, updated_at=when)


CHANGES = [
    _change(1, datetime(2025, 1, 1, 9)),
    _change(1, datetime(2025, 1, 1, 9)),          # repeated row
    _change(1, datetime(2025, 1, 1, 17), hold=1),  # same day, later
    _change(1, datetime(2025, 1, 1, 23, 59, 59)),
    _change(1, datetime(2025, 1, 5, 0)),          # gap of days
    _change(1, datetime(2025, 3, 2, 12)),         # gap of months
    _change(2, datetime(2025, 2, 28, 23)),
    _change(2, datetime(2025, 3, 1, 0, 0, 1)),
    _change(3, datetime(2025, 6, 1)),             # single version
]


def _brute(changes):
    by = {}
    for c in changes:
        by.setdefault(c["shipment_id"], set()).add(c["updated_at"])
    out = set()
    for sid, times in by.items():
        ordered = sorted(times)
        for i, t in enumerate(ordered):
            nxt = ordered[i + 1] if i + 1 < len(ordered) else None
            out.add((sid, t, nxt, nxt is None))
    return out


def _intervals(df):
    return {(r.shipment_id, r.valid_from, r.valid_to, r.is_current)
            for r in df.select("shipment_id", "valid_from", "valid_to", "is_current").collect()}


def test_history_matches_brute_force(spark):
    rows = base_rows()
    rows["shipment"] = CHANGES
    wh = build(spark, rows)
    got = operations.shipment_state_history(wh)
    assert got.count() == len(_brute(CHANGES))
    assert _intervals(got) == _brute(CHANGES)


def test_merge_equals_recompute(spark):
    first, later = CHANGES[:5] + CHANGES[6:7], CHANGES[5:6] + CHANGES[7:]
    rows = base_rows()
    rows["shipment"] = first
    stored = operations.shipment_state_history(build(spark, rows))
    rows["shipment"] = later
    merged = operations.merge_state_history(stored, build(spark, rows).shipment)
    assert _intervals(merged) == _brute(CHANGES)
    assert merged.count() == len(_brute(CHANGES))
