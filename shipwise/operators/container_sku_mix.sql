-- Containers holding two or more distinct products.
SELECT container_key, CAST(count(DISTINCT sku) AS BIGINT) AS skus, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(count(DISTINCT location_type_id) AS BIGINT) AS location_types
FROM inventory_summary WHERE container_key IS NOT NULL AND sku IS NOT NULL
GROUP BY container_key HAVING count(DISTINCT sku) >= 2
