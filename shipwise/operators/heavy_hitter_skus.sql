-- Products on at least one percent of distinct order lines, counted exactly.
WITH lines AS (SELECT * FROM order_line QUALIFY row_number() OVER (PARTITION BY order_sku_id ORDER BY shipment_id) = 1),
n AS (SELECT count(*) AS n FROM lines)
SELECT sku, CAST(count(*) AS DOUBLE) AS approx_lines, count(*) / (SELECT n FROM n) AS share
FROM lines GROUP BY sku HAVING count(*) >= 0.01 * (SELECT n FROM n)
