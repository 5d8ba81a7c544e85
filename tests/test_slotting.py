"""Groups of products that ship together: full groups, and every turn an improvement."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from shipwise.config import ReportConfig
from shipwise.operators import slotting
from shipwise.sources.tables import Warehouse
from tests.conftest import data_dir


def _score(shipments: dict, groups: dict) -> int:
    return sum(groups[a] == groups[b] for skus in shipments.values() for a, b in combinations(sorted(skus), 2))


def test_every_turn_brings_more_joint_shipments_together(spark):
    rng = random.Random(2)
    shipments = {}
    for i in range(300):
        family = rng.randrange(6)  # products of a family ship together but start apart
        shipments[i] = set(rng.sample([s for s in range(60) if s % 6 == family], 3)) | {rng.randrange(60)}
    shipped = spark.createDataFrame([(i, s) for i, skus in shipments.items() for s in skus], "shipment_id long, sku long")
    groups = spark.createDataFrame([(s, s // 10) for s in range(80)], "sku long, group_id long")  # 20 never ship
    scores = [_score(shipments, {r.sku: r.group_id for r in groups.collect()})]
    for turn in range(4):
        groups = slotting.improve(shipped, groups, turn)
        found = {r.sku: r.group_id for r in groups.collect()}
        assert len(found) == 80 and set(Counter(found.values()).values()) == {10}
        scores.append(_score(shipments, found))
        assert scores[-1] == slotting.joint_shipments(shipped, groups)
    assert scores == sorted(scores) and scores[-1] > 1.2 * scores[0]


def test_groups_beat_those_by_number_of_shipments(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    found = {r.sku: r.group_id for r in slotting.slotting_groups(wh, ReportConfig(), turns=3).collect()}
    shipments = defaultdict(set)
    for r in wh.order_line.select("shipment_id", "sku").distinct().collect():
        if r.sku in found:
            shipments[r.shipment_id].add(r.sku)
    counts = Counter(s for skus in shipments.values() for s in skus)
    plain = {s: i // 50 for i, s in enumerate(sorted(found, key=lambda s: (-counts[s], s)))}
    assert max(Counter(found.values()).values()) <= 50 and len(set(found.values())) == -(-len(found) // 50)
    assert _score(shipments, found) > _score(shipments, plain)
