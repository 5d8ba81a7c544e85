-- Held, uncancelled orders with unshipped shipments and the units on those shipments.
WITH cur AS (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1), lines AS (SELECT * FROM order_line QUALIFY row_number() OVER (PARTITION BY order_sku_id ORDER BY shipment_id) = 1),
o AS (SELECT order_id FROM customer_order
      WHERE (is_hold = 1 OR is_temp_hold = 1) AND (is_cancelled IS NULL OR is_cancelled <> 1)),
s AS (SELECT cur.shipment_id, cur.order_id FROM cur JOIN o ON cur.order_id = o.order_id WHERE cur.shipped_date IS NULL)
SELECT s.order_id, CAST(count(DISTINCT s.shipment_id) AS BIGINT) AS open_shipments,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS open_units
FROM s LEFT JOIN lines l ON l.shipment_id = s.shipment_id
GROUP BY s.order_id
