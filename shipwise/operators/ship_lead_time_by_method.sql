-- Hours from authorization to shipping per requested ship method.
WITH cur AS (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1),
m AS (SELECT DISTINCT shipment_id, requested_ship_method FROM proship_shipment_lookup WHERE requested_ship_method IS NOT NULL),
h AS (
  SELECT m.requested_ship_method, (epoch_us(cur.shipped_date) - epoch_us(cur.authorized)) / 3600000000.0 AS hours
  FROM cur JOIN m ON cur.shipment_id = m.shipment_id
  WHERE cur.authorized IS NOT NULL AND cur.shipped_date IS NOT NULL
)
SELECT requested_ship_method, CAST(count(*) AS BIGINT) AS shipments, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM h GROUP BY requested_ship_method
