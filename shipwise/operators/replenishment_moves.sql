WITH pick AS (
    SELECT sku, sum(greatest(coalesce(quantity, 0), 0)) AS held FROM inventory_summary
    WHERE location_type_id IN (1, 7) AND id IN (SELECT inventory_summary_id FROM wh_storage_unit WHERE loc1 <> '')
    GROUP BY 1
), reserve AS (
    SELECT r.*, s.sls_max_3_day - coalesce(held, 0)
        - (sum(quantity) OVER (PARTITION BY r.sku ORDER BY quantity, id) - quantity) AS wanted
    FROM inventory_summary r JOIN sku s ON s.sku = r.sku LEFT JOIN pick p ON p.sku = r.sku
    WHERE location_type_id IN (2, 3, 4) AND quantity > 0
)
SELECT id AS inventory_summary_id, sku, container_key, CAST(least(quantity, wanted) AS BIGINT) AS units
FROM reserve WHERE wanted > 0
