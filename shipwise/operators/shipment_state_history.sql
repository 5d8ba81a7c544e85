-- Validity interval of every distinct shipment state version.
WITH v AS (
  SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id, updated_at ORDER BY order_id) = 1
)
SELECT shipment_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY shipment_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY shipment_id ORDER BY updated_at) IS NULL AS is_current,
       authorized, imported_date, shipped_date, is_backorder, is_drop_ship, is_cancelled, is_hold, is_temp_hold
FROM v
