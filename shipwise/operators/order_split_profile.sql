-- Number of orders by how many shipments carry them.
WITH cur AS (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1),
n AS (SELECT order_id, count(DISTINCT shipment_id) AS n FROM cur GROUP BY order_id)
SELECT CAST(n AS BIGINT) AS shipments_per_order, CAST(count(*) AS BIGINT) AS orders FROM n GROUP BY n
