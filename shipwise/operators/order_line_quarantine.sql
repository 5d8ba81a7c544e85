-- Distinct order lines failing a rule, one row per line and rule.
WITH lines AS (SELECT * FROM order_line QUALIFY row_number() OVER (PARTITION BY order_sku_id ORDER BY shipment_id) = 1)
SELECT order_sku_id, 'bad_quantity' AS reason FROM lines WHERE quantity IS NULL OR quantity < 1
UNION ALL
SELECT order_sku_id, 'unknown_sku' FROM lines l WHERE NOT EXISTS (SELECT 1 FROM sku k WHERE k.sku = l.sku)
UNION ALL
SELECT order_sku_id, 'unknown_shipment' FROM lines l WHERE NOT EXISTS (SELECT 1 FROM shipment s WHERE s.shipment_id = l.shipment_id)
