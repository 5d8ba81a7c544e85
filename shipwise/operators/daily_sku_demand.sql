-- Lines and units ordered per product per day.
WITH lines AS (SELECT * FROM order_line QUALIFY row_number() OVER (PARTITION BY order_sku_id ORDER BY shipment_id) = 1)
SELECT CAST(created_at AS DATE) AS day, sku, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM lines GROUP BY 1, 2
