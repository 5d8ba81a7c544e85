-- Product pairs sharing at least max(2, 0.002 x shipments) shipments.
WITH b AS (SELECT DISTINCT shipment_id, sku FROM order_line),
s AS (SELECT count(DISTINCT shipment_id) AS s FROM order_line)
SELECT x.sku AS sku_a, y.sku AS sku_b, CAST(count(*) AS BIGINT) AS shipments
FROM b x JOIN b y ON x.shipment_id = y.shipment_id AND x.sku < y.sku
GROUP BY 1, 2
HAVING count(*) >= greatest(2, 0.002 * (SELECT s FROM s))
