WITH state AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) AS nth FROM shipment)
    WHERE nth = 1 AND is_cancelled IS DISTINCT FROM 1
), lines AS (
    SELECT shipment_id, sum(quantity) AS units
    FROM (SELECT DISTINCT order_sku_id, shipment_id, quantity FROM order_line) GROUP BY 1
), promises AS (
    SELECT shipment_id, max(expected_delivery_date) AS promise FROM proship_shipment_lookup GROUP BY 1
), totals AS (
    SELECT order_id,
        count(*) FILTER (shipped_date IS NOT NULL) AS shipped,
        count(*) FILTER (shipped_date IS NULL AND imported_date IS NOT NULL) AS exported,
        count(*) FILTER (shipped_date IS NULL AND imported_date IS NULL) AS waiting,
        count(*) FILTER (shipped_date IS NULL AND imported_date IS NULL
            AND shipment_id IN (SELECT shipment_id FROM exporting_flags)) AS flagged,
        sum(units) FILTER (shipped_date IS NULL) AS open_units,
        min(promise) FILTER (shipped_date IS NULL) AS next_promise
    FROM state LEFT JOIN lines USING (shipment_id) LEFT JOIN promises USING (shipment_id) GROUP BY 1
)
SELECT o.order_id, o.is_cancelled, coalesce(o.is_hold = 1, false) OR coalesce(o.is_temp_hold = 1, false) AS on_hold,
    coalesce(shipped, 0) AS shipped, coalesce(exported, 0) AS exported, coalesce(waiting, 0) AS waiting,
    coalesce(flagged, 0) AS flagged, CAST(coalesce(open_units, 0) AS BIGINT) AS open_units, next_promise,
    coalesce(next_promise < TIMESTAMP '2025-11-01', false) AS overdue
FROM customer_order o LEFT JOIN totals t ON t.order_id = o.order_id
