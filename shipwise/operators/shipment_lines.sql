-- Each distinct order line with its shipment's count of distinct SKUs.
WITH lines AS (
  SELECT * FROM order_line
  QUALIFY row_number() OVER (PARTITION BY order_sku_id ORDER BY shipment_id) = 1
), counts AS (
  SELECT shipment_id, count(DISTINCT sku) AS total_skus_in_shipment FROM lines GROUP BY shipment_id
)
SELECT l.order_sku_id, l.shipment_id, l.sku, l.quantity AS sku_units_in_shipment,
       CAST(c.total_skus_in_shipment AS BIGINT) AS total_skus_in_shipment
FROM lines l JOIN counts c ON l.shipment_id = c.shipment_id
