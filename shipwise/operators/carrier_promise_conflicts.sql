-- Shipments with two or more distinct carrier promises.
WITH p AS (
  SELECT DISTINCT shipment_id, requested_ship_method, expected_delivery_date, expected_send_date,
         expected_days_in_transit
  FROM proship_shipment_lookup
)
SELECT shipment_id, CAST(count(*) AS BIGINT) AS promises,
       CAST(count(DISTINCT expected_delivery_date) AS BIGINT) AS delivery_dates,
       CAST(count(DISTINCT expected_send_date) AS BIGINT) AS send_dates
FROM p GROUP BY shipment_id HAVING count(*) >= 2
