"""How validation parts accepted rows from held-back ones."""

from __future__ import annotations

from datetime import datetime

from shipwise.operators import quality
from tests.builders import build

T0 = datetime(2025, 10, 1)


def _lines(spark):
    line = lambda i, n: dict(order_sku_id=i, order_id=1, shipment_id=1, sku=5, quantity=n, created_at=T0)
    return build(spark, {"order_line": [line(1, 1), line(1, 1), line(2, 1), line(2, 2), line(2, 2), line(3, None),
                                        line(None, 1), line(None, 2), line(None, 2)]})["order_line"]


def test_rows_are_split_by_null_and_conflicting_keys(spark):
    accepted, held = quality.split_accepted("order_line", _lines(spark))
    assert sorted((r.order_sku_id, r.quantity) for r in accepted.collect()) == [(1, 1), (3, None)]
    got = sorted((r.rule, r.order_sku_id or 0, r.quantity) for r in held.collect())
    both = [(0, 1), (0, 2), (0, 2)]
    assert got == [("conflicting_key", *r) for r in [*both, (2, 1), (2, 2), (2, 2)]] + [("null_key", *r) for r in both]


def test_accepted_rows_are_told_by_their_key_alone(spark):
    accepted, _ = quality.split_accepted("order_line", _lines(spark))
    plan = accepted._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("quantity" in line for line in joins)
