-- Distinct (shipment, queue) flags whose shipment has shipped or been cancelled.
WITH cur AS (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1)
SELECT DISTINCT f.shipment_id, f.work_type_id, cur.shipped_date, cur.is_cancelled
FROM exporting_flags f JOIN cur ON f.shipment_id = cur.shipment_id
WHERE cur.shipped_date IS NOT NULL OR cur.is_cancelled = 1
