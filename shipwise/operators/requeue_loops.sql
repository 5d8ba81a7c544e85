-- Shipments with three or more distinct requeue attempts.
WITH a AS (SELECT DISTINCT * FROM exporting_shipments WHERE requeue = 1)
SELECT shipment_id, CAST(count(*) AS BIGINT) AS requeue_attempts,
       coalesce(bool_or(requeue_processed = 0), false) AS open_requeue,
       min(attempted_at) AS first_requeue_at, max(attempted_at) AS last_requeue_at
FROM a GROUP BY shipment_id HAVING count(*) >= 3
