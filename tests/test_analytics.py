"""Operations, decision, inventory, demand, storage and quality jobs against their reference SQL."""

from __future__ import annotations

import pytest

from shipwise.plans import analytics_jobs as jobs
from shipwise.plans import quality_jobs
from shipwise.reference_sql import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck

QUERIES = {
    "flag_queue_summary": jobs.flag_queue_summary,
    "stale_flags": jobs.stale_flags,
    "requeue_loops": jobs.requeue_loops,
    "carrier_promise_conflicts": jobs.carrier_promise_conflicts,
    "ship_lead_time_by_method": jobs.ship_lead_time_by_method,
    "on_time_send_rate": jobs.on_time_send_rate,
    "export_latency": jobs.export_latency,
    "order_split_profile": jobs.order_split_profile,
    "held_orders_open_shipments": jobs.held_orders_open_shipments,
    "shipment_state_history": jobs.shipment_state_history,
    "oversold_skus": jobs.oversold_skus,
    "backorder_sourcing": jobs.backorder_sourcing,
    "reno_enablement_gaps": jobs.reno_enablement_gaps,
    "bin_capacity_utilization": jobs.bin_capacity_utilization,
    "negative_stock_bins": jobs.negative_stock_bins,
    "unaddressed_pick_bins": jobs.unaddressed_pick_bins,
    "stuck_tasks": jobs.stuck_tasks,
    "task_cycle_time": jobs.task_cycle_time,
    "staff_productivity": jobs.staff_productivity,
    "tasks_without_transactions": jobs.tasks_without_transactions,
    "dock_dwell": jobs.dock_dwell,
    "location_type_stock": jobs.location_type_stock,
    "container_sku_mix": jobs.container_sku_mix,
    "top_skus_by_site": jobs.top_skus_by_site,
    "daily_sku_demand": jobs.daily_sku_demand,
    "abc_classification": jobs.abc_classification,
    "days_of_cover": jobs.days_of_cover,
    "heavy_hitter_skus": jobs.heavy_hitter_skus,
    "frequent_sku_pairs": jobs.frequent_sku_pairs,
    "storage_unit_lineage": jobs.storage_unit_lineage,
    "storage_unit_ancestry": jobs.storage_unit_ancestry,
    "storage_unit_root": jobs.storage_unit_root,
    "storage_loops": jobs.storage_loops,
    "stock_rollup_by_node": jobs.stock_rollup_by_node,
    "raw_table_validation": quality_jobs.raw_table_validation,
    "referential_orphans": quality_jobs.referential_orphans,
    "order_line_quarantine": quality_jobs.order_line_quarantine,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, folder):
    df = QUERIES[name](spark, data_dir(folder))
    assert_same_rows(df, duck(folder), reference_sql(name))
