"""Small warehouses built row by row for unit tests.

All rows here are made up for the tests. `base_rows()` is one pending queue
shipment with one line that passes every filter of the report; a test copies
it and changes only what its case is about.
"""

from __future__ import annotations

import copy
from datetime import datetime

from shipwise.sources.tables import TABLE_SCHEMAS, Warehouse

AS_OF = datetime(2025, 11, 1)
SKU = 100000000001
SHIPMENT = 1


def base_rows() -> dict[str, list[dict]]:
    return copy.deepcopy({
        "customer_order": [dict(order_id=1, date_created=datetime(2025, 10, 1), is_cancelled=0, is_hold=0,
                                is_temp_hold=0, order_source="web")],
        "shipment": [dict(shipment_id=SHIPMENT, order_id=1, authorized=datetime(2025, 10, 20, 10, 0, 0),
                          is_backorder=0, is_drop_ship=0, is_cancelled=0, is_hold=0, is_temp_hold=0,
                          updated_at=datetime(2025, 10, 20, 10, 0, 0))],
        "order_line": [dict(order_sku_id=10, order_id=1, shipment_id=SHIPMENT, sku=SKU, quantity=2,
                            created_at=datetime(2025, 10, 20))],
        "exporting_flags": [dict(shipment_id=SHIPMENT, priority_code="P1-RUSH", work_type_id=38,
                                 work_type="Exception Hold", is_gb=0, flagged_at=datetime(2025, 10, 21))],
        "exporting_shipments": [],
        "proship_shipment_lookup": [dict(shipment_id=SHIPMENT, requested_ship_method="GROUND",
                                         expected_delivery_date=datetime(2025, 10, 25),
                                         expected_send_date=datetime(2025, 10, 22), expected_days_in_transit=3,
                                         quoted_at=datetime(2025, 10, 20))],
        "sku": [dict(sku=SKU, sze="M", color="Red", title="Tee", inventory=5, is_bits=0, is_drop_ship=0,
                     reno_enable=1)],
        "administrators": [dict(id=1, username="a", role="lead", is_active=1),
                           dict(id=2, username="b", role="picker", is_active=1)],
        "inventory_summary": [],
        "wh_storage_unit": [],
        "inventory_work_queue": [],
        "inventory_transaction": [],
    })


def build(spark, rows: dict[str, list[dict]]) -> Warehouse:
    frames = {}
    for name, schema in TABLE_SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Warehouse.from_frames(spark, frames)


def moving_stock_rows(rows, *, stock_id, sku, quantity, parent, task_id, dock_name=None):
    """Add a dock stock row held by a leaf under `parent`, with a live move task and a valid transaction."""
    container = f"C{stock_id}"
    rows["inventory_summary"].append(dict(id=stock_id, sku=sku, quantity=quantity, location_type_id=11,
                                          loc_max_units=100, container_key=container))
    rows["wh_storage_unit"].append(dict(id=10_000 + stock_id, inventory_summary_id=stock_id,
                                        parent_storage_unit_id=parent))
    if dock_name is not None and not any(u["id"] == parent for u in rows["wh_storage_unit"]):
        rows["wh_storage_unit"].append(dict(id=parent, name=dock_name))
    rows["inventory_work_queue"].append(dict(id=task_id, container_key=container, sku=sku, quantity=5,
                                             work_type_id=1, end_location="E",
                                             started_date=datetime(2025, 10, 30)))
    rows["inventory_transaction"].append(dict(id=task_id * 10, inventory_work_queue_id=task_id, created_admin_id=1,
                                              completed_admin_id=2, created_at=datetime(2025, 10, 30),
                                              loaded_at=datetime(2025, 10, 30)))
