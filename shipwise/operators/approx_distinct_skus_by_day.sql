-- Distinct products ordered per day (exact, within any approximation bound).
SELECT CAST(created_at AS DATE) AS day, CAST(count(DISTINCT sku) AS DOUBLE) AS approx_distinct_skus
FROM order_line GROUP BY 1
