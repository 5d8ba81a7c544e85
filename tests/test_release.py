"""Whole-shipment reservations against a plain loop, and what transfers must keep to."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from shipwise.functions.running import running_within
from shipwise.operators import release

SITES = ["a", "b", "c"]


def _random_case(seed: int, shipments: int, skus: int):
    rng = random.Random(seed)
    needs = []
    for shipment in range(shipments):
        turn = rng.randrange(shipments // 2)  # ties are settled by the shipment's number
        for sku in rng.sample(range(skus), rng.randint(1, 3)) + ([0] if rng.random() < 0.5 else []):
            if not any(r[0] == shipment and r[1] == sku for r in needs):
                needs.append((shipment, sku, rng.randint(1, 4), turn))
    stock = [(sku, *(rng.choice([None, -2, 0, 3, 8, 20]) for _ in SITES)) for sku in range(0, skus, 1 if seed % 2 else 2)]
    return needs, stock


def _frames(spark, needs, stock):
    return (spark.createDataFrame(needs, "shipment_id long, sku long, units long, turn long"),
            spark.createDataFrame(stock, "sku long, a long, b long, c long"))


@pytest.mark.parametrize(("seed", "shipments", "skus"), [(1, 150, 12), (2, 80, 5), (3, 60, 40)])
def test_shipments_take_turns(spark, seed, shipments, skus):
    needs, stock = _random_case(seed, shipments, skus)
    got = {r.shipment_id: r.site for r in release.reserve_whole(
        *_frames(spark, needs, stock), SITES, ["turn", "shipment_id"]).collect()}
    assert len(got) == shipments
    left = {site: {row[0]: max(row[i + 1] or 0, 0) for row in stock} for i, site in enumerate(SITES)}
    by_shipment = defaultdict(dict)
    for shipment, sku, units, turn in needs:
        by_shipment[turn, shipment][sku] = units
    for (_, shipment), wanted in sorted(by_shipment.items()):
        able = [s for s in SITES if all(left[s].get(k, 0) >= n for k, n in wanted.items())]
        site = got[shipment]
        assert site in able if able else site is None
        for sku, units in wanted.items() if site else ():
            left[site][sku] -= units


@pytest.mark.parametrize("seed", [1, 5])
def test_transfers_let_more_shipments_leave(spark, seed):
    needs, stock = _random_case(seed, 120, 15)
    frames = _frames(spark, needs, stock)
    already = {r.shipment_id: r.site for r in release.reserve_whole(*frames, SITES, ["turn", "shipment_id"]).collect()
               if r.site}
    transfers, helped = release.rebalance(*frames, SITES)
    moved = {r.shipment_id: r.site for r in helped.collect()}
    assert moved and not moved.keys() & already.keys()
    left = Counter({(site, row[0]): max(row[i + 1] or 0, 0) for row in stock for i, site in enumerate(SITES)})
    for r in transfers.collect():
        left[r.from_site, r.sku] -= r.units
        assert r.units > 0 and left[r.from_site, r.sku] >= 0  # no site gives more than it has
    for r in transfers.collect():
        left[r.to_site, r.sku] += r.units
    # after the moves all of them can leave at once, those that needed no transfer included
    for shipment, sku, units, _ in needs:
        if site := (already | moved).get(shipment):
            left[site, sku] -= units
    assert min(left.values()) >= 0


def test_sums_before_a_row_go_on_across_ranges(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.choice([None, 1, 5]), 1) for i in range(400)]
    got = running_within(spark.createDataFrame(rows, "key long, at long, x long, y long"), "key", ["at"], ["x", "y"], 7)
    sums = defaultdict(lambda: [0, 0])
    want = {}
    for key, at, x, y in rows:
        want[at] = tuple(sums[key])
        sums[key][0] += x or 0
        sums[key][1] += y
    assert {r["at"]: (r.before_x, r.before_y) for r in got.collect()} == want
