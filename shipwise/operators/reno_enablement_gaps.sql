-- Products on recent open shipments whose Reno enable flag is not 1.
WITH cur AS (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1), lines AS (SELECT * FROM order_line QUALIFY row_number() OVER (PARTITION BY order_sku_id ORDER BY shipment_id) = 1)
SELECT k.sku, k.reno_enable, CAST(count(DISTINCT l.shipment_id) AS BIGINT) AS shipments
FROM cur JOIN lines l ON cur.shipment_id = l.shipment_id
JOIN sku k ON l.sku = k.sku AND k.is_bits = 0 AND k.is_drop_ship = 0
WHERE cur.shipped_date IS NULL AND cur.is_cancelled = 0 AND cur.is_hold = 0
  AND cur.authorized >= DATE '2025-11-01' - 120
  AND (k.reno_enable IS NULL OR k.reno_enable <> 1)
GROUP BY k.sku, k.reno_enable
