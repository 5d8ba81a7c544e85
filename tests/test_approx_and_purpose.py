"""Approximate queries within their error bounds, and by-purpose queries against brute force."""

from __future__ import annotations

import math
from datetime import datetime

import pandas as pd
import pytest

from shipwise.config import ReportConfig
from shipwise.operators import decisions, demand, requeue_model
from shipwise.plans import analytics_jobs as jobs
from shipwise.plans import report_jobs
from shipwise.sources.tables import Warehouse
from tests.conftest import data_dir, duck


def test_approx_distinct_skus_within_five_percent(spark):
    got = {r.day: r.approx_distinct_skus for r in jobs.approx_distinct_skus_by_day(spark, data_dir("sf0.01")).collect()}
    exact = dict(duck("sf0.01").execute(
        "SELECT CAST(created_at AS DATE), count(DISTINCT sku) FROM order_line GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_queue_age_quantiles_within_one_percent(spark):
    got = {r.work_type_id: r for r in jobs.approx_queue_age_quantiles(spark, data_dir("sf0.01")).collect()}
    ages = duck("sf0.01").execute("""
        WITH cur AS (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1)
        SELECT DISTINCT f.work_type_id, f.shipment_id,
               (epoch_us(TIMESTAMP '2025-11-01') - epoch_us(cur.authorized)) / 86400e6 AS age
        FROM exporting_flags f JOIN cur ON f.shipment_id = cur.shipment_id
        WHERE f.work_type_id IS NOT NULL AND cur.imported_date IS NULL AND cur.shipped_date IS NULL
          AND cur.is_cancelled = 0 AND cur.authorized IS NOT NULL""").df()
    for queue, grp in ages.groupby("work_type_id"):
        values = sorted(grp["age"])
        n = len(values)
        assert got[queue].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * n) - 1)]
            assert abs(getattr(got[queue], col) - exact) <= 0.01 * abs(exact) + 1e-9


def test_triage_labels_follow_their_figures(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    cfg = ReportConfig()
    out = decisions.shipment_triage(wh, cfg).toPandas()
    flagged = duck("sf0.01").execute("SELECT count(DISTINCT shipment_id) FROM exporting_flags WHERE work_type_id = 38").fetchone()[0]
    assert len(out) == flagged and out["shipment_id"].is_unique
    assert set(out["label"]) <= set(decisions.TRIAGE_LABELS)
    pending = {r.shipment_id for r in decisions.pending_shipment_ids(wh, cfg).collect()}
    faults = out[out["label"] == "flagging_fault"]
    assert not faults["shipment_id"].isin(pending & set(out[out["sku_count"] > 0]["shipment_id"])).any()
    waiting = out[out["label"] == "waiting_for_units"]
    assert ((waiting["skus_without_stock"] > 0) | (waiting["best_single_site_skus"] < waiting["sku_count"])).all()
    split = out[out["label"] == "split"]
    assert (split["best_single_site_skus"] < split["sku_count"]).all()
    ready = out[out["label"] == "ready"]
    assert (ready["best_single_site_skus"] == ready["sku_count"]).all()
    # every split candidate that is not a replacement and not oversold is labelled split
    cands = {r.shipment_id for r in decisions.split_candidates(wh, cfg).collect()}
    labelled = dict(zip(out["shipment_id"], out["label"]))
    assert all(labelled[s] in ("split", "replacement", "oversold", "waiting_for_units") for s in cands)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_triage_reasons_cover_the_label(spark, folder):
    wh = Warehouse(spark, data_dir(folder))
    cfg = ReportConfig()
    labels = decisions.shipment_triage(wh, cfg).toPandas().set_index("shipment_id")
    reasons = decisions.shipment_triage_reasons(wh, cfg).toPandas()
    assert not reasons.duplicated().any()
    assert set(reasons["shipment_id"]) == set(labels.index)
    assert set(reasons["reason"]) <= set(decisions.TRIAGE_LABELS)
    by_shipment = reasons.groupby("shipment_id")["reason"].apply(set)
    for sid, found in by_shipment.items():
        row = labels.loc[sid]
        assert row["label"] in found
        assert ("ready" in found) == (found == {"ready"})
        if "flagging_fault" not in found:
            assert ("oversold" in found) == (row["oversold_skus"] > 0)
            if row["skus_without_stock"] > 0:
                assert "waiting_for_units" in found and "split" not in found
        if "split" in found:
            assert row["best_single_site_skus"] < row["sku_count"]


def test_forecast_matches_brute_force(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    cfg = ReportConfig()
    got = demand.sku_demand_forecast(wh, cfg).toPandas().set_index("sku")
    lines = duck("sf0.01").execute("""
        SELECT DISTINCT order_sku_id, sku, quantity, created_at FROM order_line
        WHERE created_at >= TIMESTAMP '2025-11-01' - INTERVAL 56 DAY AND created_at < TIMESTAMP '2025-11-01'""").df()
    start = pd.Timestamp(datetime(2025, 11, 1)) - pd.Timedelta(days=56)
    lines["week"] = ((lines["created_at"] - start).dt.total_seconds() // (7 * 86400)).astype(int)
    weekly = lines.assign(q=lines["quantity"].fillna(0)).groupby(["sku", "week"])["q"].sum()
    for sku in weekly.index.get_level_values(0).unique():
        series = [float(weekly.get((sku, w), 0.0)) for w in range(8)]
        level = series[0]
        for x in series[1:]:
            level = 0.3 * x + 0.7 * level
        assert abs(got.loc[sku, "forecast_units"] - level) < 1e-6
        assert got.loc[sku, "last_week_units"] == series[-1]


def test_requeue_model_learns_a_planted_signal(spark):
    # made-up training rows: shipments with many flags are the requeued ones
    rows = []
    for i in range(400):
        flags = float(i % 5)
        label = 1.0 if flags >= 3 else 0.0
        rows.append((i, *[flags if f == "flags" else float((i * 7 + k) % 3) for k, f in enumerate(requeue_model.FEATURES)], label))
    df = spark.createDataFrame(rows, ["shipment_id", *requeue_model.FEATURES, "label"])
    train, test = df.randomSplit([0.7, 0.3], seed=3)
    model = requeue_model.fit(train)
    assert requeue_model.area_under_roc(model, test) > 0.95


def test_requeue_scores_cover_the_queue(spark):
    out = jobs.requeue_risk_model(spark, data_dir("sf0.01")).toPandas()
    queued = report_jobs.pending_shipments(spark, data_dir("sf0.01")).count()
    assert 0 < len(out) <= queued and out["shipment_id"].is_unique
    assert out["requeue_probability"].between(0, 1).all()
