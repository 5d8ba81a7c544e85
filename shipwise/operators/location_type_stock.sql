-- Units and capacity per product and location type.
SELECT sku, location_type_id, CAST(count(*) AS BIGINT) AS bins, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(loc_max_units) AS BIGINT) AS capacity
FROM inventory_summary WHERE sku IS NOT NULL GROUP BY sku, location_type_id
