-- Rows and rule failures (NULL key, repeated row, conflicting key) of every input table.
SELECT 'customer_order' AS table_name, rule, CAST((SELECT count(*) FROM customer_order) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM customer_order WHERE order_id IS NULL)),
             ('repeated_row', (SELECT count(*) FROM customer_order) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_order))),
             ('conflicting_key', (SELECT count(*) FROM customer_order a WHERE EXISTS (SELECT 1 FROM customer_order b WHERE a.order_id IS NOT DISTINCT FROM b.order_id AND (a.order_id IS DISTINCT FROM b.order_id OR a.date_created IS DISTINCT FROM b.date_created OR a.is_cancelled IS DISTINCT FROM b.is_cancelled OR a.is_hold IS DISTINCT FROM b.is_hold OR a.is_temp_hold IS DISTINCT FROM b.is_temp_hold OR a.order_source IS DISTINCT FROM b.order_source OR a.external_ref IS DISTINCT FROM b.external_ref))))) v(rule, bad)
UNION ALL
SELECT 'shipment' AS table_name, rule, CAST((SELECT count(*) FROM shipment) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM shipment WHERE shipment_id IS NULL)),
             ('repeated_row', (SELECT count(*) FROM shipment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipment))),
             ('conflicting_key', (SELECT count(*) FROM shipment a WHERE EXISTS (SELECT 1 FROM shipment b WHERE a.shipment_id IS NOT DISTINCT FROM b.shipment_id AND a.updated_at IS NOT DISTINCT FROM b.updated_at AND (a.shipment_id IS DISTINCT FROM b.shipment_id OR a.order_id IS DISTINCT FROM b.order_id OR a.authorized IS DISTINCT FROM b.authorized OR a.imported_date IS DISTINCT FROM b.imported_date OR a.shipped_date IS DISTINCT FROM b.shipped_date OR a.is_backorder IS DISTINCT FROM b.is_backorder OR a.is_drop_ship IS DISTINCT FROM b.is_drop_ship OR a.is_cancelled IS DISTINCT FROM b.is_cancelled OR a.is_hold IS DISTINCT FROM b.is_hold OR a.is_temp_hold IS DISTINCT FROM b.is_temp_hold OR a.updated_at IS DISTINCT FROM b.updated_at))))) v(rule, bad)
UNION ALL
SELECT 'order_line' AS table_name, rule, CAST((SELECT count(*) FROM order_line) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM order_line WHERE order_sku_id IS NULL)),
             ('repeated_row', (SELECT count(*) FROM order_line) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_line))),
             ('conflicting_key', (SELECT count(*) FROM order_line a WHERE EXISTS (SELECT 1 FROM order_line b WHERE a.order_sku_id IS NOT DISTINCT FROM b.order_sku_id AND (a.order_sku_id IS DISTINCT FROM b.order_sku_id OR a.order_id IS DISTINCT FROM b.order_id OR a.shipment_id IS DISTINCT FROM b.shipment_id OR a.sku IS DISTINCT FROM b.sku OR a.quantity IS DISTINCT FROM b.quantity OR a.created_at IS DISTINCT FROM b.created_at))))) v(rule, bad)
UNION ALL
SELECT 'exporting_flags' AS table_name, rule, CAST((SELECT count(*) FROM exporting_flags) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM exporting_flags WHERE shipment_id IS NULL)),
             ('repeated_row', (SELECT count(*) FROM exporting_flags) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exporting_flags))),
             ('conflicting_key', 0)) v(rule, bad)
UNION ALL
SELECT 'exporting_shipments' AS table_name, rule, CAST((SELECT count(*) FROM exporting_shipments) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM exporting_shipments WHERE shipment_id IS NULL)),
             ('repeated_row', (SELECT count(*) FROM exporting_shipments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exporting_shipments))),
             ('conflicting_key', 0)) v(rule, bad)
UNION ALL
SELECT 'proship_shipment_lookup' AS table_name, rule, CAST((SELECT count(*) FROM proship_shipment_lookup) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM proship_shipment_lookup WHERE shipment_id IS NULL)),
             ('repeated_row', (SELECT count(*) FROM proship_shipment_lookup) - (SELECT count(*) FROM (SELECT DISTINCT * FROM proship_shipment_lookup))),
             ('conflicting_key', 0)) v(rule, bad)
UNION ALL
SELECT 'sku' AS table_name, rule, CAST((SELECT count(*) FROM sku) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM sku WHERE sku IS NULL)),
             ('repeated_row', (SELECT count(*) FROM sku) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sku))),
             ('conflicting_key', (SELECT count(*) FROM sku a WHERE EXISTS (SELECT 1 FROM sku b WHERE a.sku IS NOT DISTINCT FROM b.sku AND (a.sku IS DISTINCT FROM b.sku OR a.sze IS DISTINCT FROM b.sze OR a.color IS DISTINCT FROM b.color OR a.title IS DISTINCT FROM b.title OR a.inventory IS DISTINCT FROM b.inventory OR a.is_bits IS DISTINCT FROM b.is_bits OR a.is_drop_ship IS DISTINCT FROM b.is_drop_ship OR a.reno_enable IS DISTINCT FROM b.reno_enable OR a.sls_max_3_day IS DISTINCT FROM b.sls_max_3_day))))) v(rule, bad)
UNION ALL
SELECT 'administrators' AS table_name, rule, CAST((SELECT count(*) FROM administrators) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM administrators WHERE id IS NULL)),
             ('repeated_row', (SELECT count(*) FROM administrators) - (SELECT count(*) FROM (SELECT DISTINCT * FROM administrators))),
             ('conflicting_key', (SELECT count(*) FROM administrators a WHERE EXISTS (SELECT 1 FROM administrators b WHERE a.id IS NOT DISTINCT FROM b.id AND (a.id IS DISTINCT FROM b.id OR a.username IS DISTINCT FROM b.username OR a.role IS DISTINCT FROM b.role OR a.is_active IS DISTINCT FROM b.is_active))))) v(rule, bad)
UNION ALL
SELECT 'inventory_summary' AS table_name, rule, CAST((SELECT count(*) FROM inventory_summary) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM inventory_summary WHERE id IS NULL)),
             ('repeated_row', (SELECT count(*) FROM inventory_summary) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_summary))),
             ('conflicting_key', (SELECT count(*) FROM inventory_summary a WHERE EXISTS (SELECT 1 FROM inventory_summary b WHERE a.id IS NOT DISTINCT FROM b.id AND (a.id IS DISTINCT FROM b.id OR a.sku IS DISTINCT FROM b.sku OR a.quantity IS DISTINCT FROM b.quantity OR a.location_type_id IS DISTINCT FROM b.location_type_id OR a.loc_max_units IS DISTINCT FROM b.loc_max_units OR a.container_key IS DISTINCT FROM b.container_key))))) v(rule, bad)
UNION ALL
SELECT 'wh_storage_unit' AS table_name, rule, CAST((SELECT count(*) FROM wh_storage_unit) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM wh_storage_unit WHERE id IS NULL)),
             ('repeated_row', (SELECT count(*) FROM wh_storage_unit) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wh_storage_unit))),
             ('conflicting_key', (SELECT count(*) FROM wh_storage_unit a WHERE EXISTS (SELECT 1 FROM wh_storage_unit b WHERE a.id IS NOT DISTINCT FROM b.id AND (a.id IS DISTINCT FROM b.id OR a.inventory_summary_id IS DISTINCT FROM b.inventory_summary_id OR a.parent_storage_unit_id IS DISTINCT FROM b.parent_storage_unit_id OR a.name IS DISTINCT FROM b.name OR a.loc1 IS DISTINCT FROM b.loc1))))) v(rule, bad)
UNION ALL
SELECT 'inventory_work_queue' AS table_name, rule, CAST((SELECT count(*) FROM inventory_work_queue) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM inventory_work_queue WHERE id IS NULL)),
             ('repeated_row', (SELECT count(*) FROM inventory_work_queue) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_work_queue))),
             ('conflicting_key', (SELECT count(*) FROM inventory_work_queue a WHERE EXISTS (SELECT 1 FROM inventory_work_queue b WHERE a.id IS NOT DISTINCT FROM b.id AND (a.id IS DISTINCT FROM b.id OR a.container_key IS DISTINCT FROM b.container_key OR a.sku IS DISTINCT FROM b.sku OR a.quantity IS DISTINCT FROM b.quantity OR a.work_type_id IS DISTINCT FROM b.work_type_id OR a.end_location IS DISTINCT FROM b.end_location OR a.started_date IS DISTINCT FROM b.started_date OR a.completed_date IS DISTINCT FROM b.completed_date OR a.cancelled_date IS DISTINCT FROM b.cancelled_date))))) v(rule, bad)
UNION ALL
SELECT 'inventory_transaction' AS table_name, rule, CAST((SELECT count(*) FROM inventory_transaction) AS BIGINT) AS rows, CAST(bad AS BIGINT) AS bad_rows
FROM (VALUES ('null_key', (SELECT count(*) FROM inventory_transaction WHERE id IS NULL)),
             ('repeated_row', (SELECT count(*) FROM inventory_transaction) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_transaction))),
             ('conflicting_key', (SELECT count(*) FROM inventory_transaction a WHERE EXISTS (SELECT 1 FROM inventory_transaction b WHERE a.id IS NOT DISTINCT FROM b.id AND (a.id IS DISTINCT FROM b.id OR a.inventory_work_queue_id IS DISTINCT FROM b.inventory_work_queue_id OR a.created_admin_id IS DISTINCT FROM b.created_admin_id OR a.completed_admin_id IS DISTINCT FROM b.completed_admin_id OR a.created_at IS DISTINCT FROM b.created_at OR a.loaded_at IS DISTINCT FROM b.loaded_at))))) v(rule, bad)
