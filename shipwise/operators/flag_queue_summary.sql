-- Per work queue: open unexported shipments, their distinct lines, units and oldest authorization.
WITH cur AS (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1), lines AS (SELECT * FROM order_line QUALIFY row_number() OVER (PARTITION BY order_sku_id ORDER BY shipment_id) = 1),
q AS (
  SELECT DISTINCT f.work_type_id, f.shipment_id, cur.authorized
  FROM exporting_flags f JOIN cur ON f.shipment_id = cur.shipment_id
  WHERE f.work_type_id IS NOT NULL AND cur.imported_date IS NULL AND cur.shipped_date IS NULL
    AND cur.is_cancelled = 0
)
SELECT q.work_type_id,
       CAST(count(DISTINCT q.shipment_id) AS BIGINT) AS shipments,
       CAST((SELECT count(DISTINCT l.order_sku_id) FROM lines l JOIN q q2 ON l.shipment_id = q2.shipment_id WHERE q2.work_type_id = q.work_type_id) AS BIGINT) AS lines,
       CAST(coalesce((SELECT sum(l.quantity) FROM lines l JOIN q q2 ON l.shipment_id = q2.shipment_id WHERE q2.work_type_id = q.work_type_id), 0) AS BIGINT) AS units,
       min(q.authorized) AS oldest_authorized
FROM q GROUP BY q.work_type_id
