-- Child rows per reference, and those whose value no parent row has.
SELECT 'order_line.order_id' AS child_column, 'customer_order.order_id' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_order p WHERE p.order_id = c.order_id)) AS BIGINT) AS orphan_rows
FROM order_line c WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'shipment.order_id' AS child_column, 'customer_order.order_id' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_order p WHERE p.order_id = c.order_id)) AS BIGINT) AS orphan_rows
FROM shipment c WHERE c.order_id IS NOT NULL
UNION ALL
SELECT 'order_line.shipment_id' AS child_column, 'shipment.shipment_id' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shipment p WHERE p.shipment_id = c.shipment_id)) AS BIGINT) AS orphan_rows
FROM order_line c WHERE c.shipment_id IS NOT NULL
UNION ALL
SELECT 'exporting_flags.shipment_id' AS child_column, 'shipment.shipment_id' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shipment p WHERE p.shipment_id = c.shipment_id)) AS BIGINT) AS orphan_rows
FROM exporting_flags c WHERE c.shipment_id IS NOT NULL
UNION ALL
SELECT 'exporting_shipments.shipment_id' AS child_column, 'shipment.shipment_id' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shipment p WHERE p.shipment_id = c.shipment_id)) AS BIGINT) AS orphan_rows
FROM exporting_shipments c WHERE c.shipment_id IS NOT NULL
UNION ALL
SELECT 'proship_shipment_lookup.shipment_id' AS child_column, 'shipment.shipment_id' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shipment p WHERE p.shipment_id = c.shipment_id)) AS BIGINT) AS orphan_rows
FROM proship_shipment_lookup c WHERE c.shipment_id IS NOT NULL
UNION ALL
SELECT 'order_line.sku' AS child_column, 'sku.sku' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sku p WHERE p.sku = c.sku)) AS BIGINT) AS orphan_rows
FROM order_line c WHERE c.sku IS NOT NULL
UNION ALL
SELECT 'inventory_summary.sku' AS child_column, 'sku.sku' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sku p WHERE p.sku = c.sku)) AS BIGINT) AS orphan_rows
FROM inventory_summary c WHERE c.sku IS NOT NULL
UNION ALL
SELECT 'inventory_work_queue.sku' AS child_column, 'sku.sku' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM sku p WHERE p.sku = c.sku)) AS BIGINT) AS orphan_rows
FROM inventory_work_queue c WHERE c.sku IS NOT NULL
UNION ALL
SELECT 'wh_storage_unit.inventory_summary_id' AS child_column, 'inventory_summary.id' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM inventory_summary p WHERE p.id = c.inventory_summary_id)) AS BIGINT) AS orphan_rows
FROM wh_storage_unit c WHERE c.inventory_summary_id IS NOT NULL
UNION ALL
SELECT 'wh_storage_unit.parent_storage_unit_id' AS child_column, 'wh_storage_unit.id' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM wh_storage_unit p WHERE p.id = c.parent_storage_unit_id)) AS BIGINT) AS orphan_rows
FROM wh_storage_unit c WHERE c.parent_storage_unit_id IS NOT NULL
UNION ALL
SELECT 'inventory_transaction.inventory_work_queue_id' AS child_column, 'inventory_work_queue.id' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM inventory_work_queue p WHERE p.id = c.inventory_work_queue_id)) AS BIGINT) AS orphan_rows
FROM inventory_transaction c WHERE c.inventory_work_queue_id IS NOT NULL
UNION ALL
SELECT 'inventory_transaction.created_admin_id' AS child_column, 'administrators.id' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM administrators p WHERE p.id = c.created_admin_id)) AS BIGINT) AS orphan_rows
FROM inventory_transaction c WHERE c.created_admin_id IS NOT NULL
UNION ALL
SELECT 'inventory_transaction.completed_admin_id' AS child_column, 'administrators.id' AS parent_column,
  CAST(count(*) AS BIGINT) AS child_rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM administrators p WHERE p.id = c.completed_admin_id)) AS BIGINT) AS orphan_rows
FROM inventory_transaction c WHERE c.completed_admin_id IS NOT NULL
