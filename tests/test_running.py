"""Distributed running totals and maxima against a sorted Python loop."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shipwise.functions.running import global_running_max_before, global_running_sum, next_within_key


def _rows():
    rng = random.Random(7)
    rows = [(i, rng.choice([None, rng.randint(-50, 50)])) for i in range(500)]
    rng.shuffle(rows)
    return rows


def test_running_max_before_matches_loop(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.m for r in global_running_max_before(df, [F.col("k")], "v", "m", partitions=7).collect()}
    best, expected = None, {}
    for k, v in sorted(rows):
        expected[k] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


def test_running_sum_matches_loop(spark):
    rows = [(k, v if v is not None else 0) for k, v in _rows()]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.s for r in global_running_sum(df, [F.col("k").desc()], "v", "s", partitions=5).collect()}
    total, expected = 0, {}
    for k, v in sorted(rows, reverse=True):
        total += v
        expected[k] = total
    assert got == expected


def test_next_within_key_matches_loop(spark):
    # one hot key holds most rows, so it spans many ranges; NULL keys form their own group
    rng = random.Random(11)
    rows = [(1, t) for t in range(0, 3000, 3)]
    rows += [(rng.choice([None, 2, 3, 4, 5]), t) for t in range(1, 400, 2)]
    rows += [(6, 10)]
    rows = list({(k, t) for k, t in rows})
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k long, t long")
    got = {(r.k, r.t): r.n for r in next_within_key(df, "k", "t", "n", partitions=13).collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        ts = sorted(t for k, t in rows if k == key)
        for a, b in zip(ts, ts[1:] + [None]):
            expected[(key, a)] = b
    assert got == expected


def test_next_within_key_more_ranges_than_rows(spark):
    df = spark.createDataFrame([(1, 5), (1, 9), (2, 1)], "k long, t long")
    got = {(r.k, r.t): r.n for r in next_within_key(df, "k", "t", "n", partitions=16).collect()}
    assert got == {(1, 5): 9, (1, 9): None, (2, 1): None}
