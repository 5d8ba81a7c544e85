-- The ten products with the most units at each site.
WITH site AS (
  SELECT sku,
    sum(CASE WHEN location_type_id = 6 THEN quantity END) AS reno,
    sum(CASE WHEN location_type_id = 8 THEN quantity END) AS indy,
    sum(CASE WHEN location_type_id = 9 THEN quantity END) AS indy_putaway,
    sum(CASE WHEN location_type_id IN (1, 2, 3, 4, 7) THEN quantity END) AS brooklyn
  FROM inventory_summary
  WHERE loc_max_units <> 0 AND sku IS NOT NULL AND location_type_id IN (1, 2, 3, 4, 6, 7, 8, 9)
  GROUP BY sku
),
l AS (
  SELECT 'Reno' AS site, sku, reno AS units FROM site UNION ALL
  SELECT 'Indy', sku, indy FROM site UNION ALL
  SELECT 'Indy Putaway', sku, indy_putaway FROM site UNION ALL
  SELECT 'Brooklyn', sku, brooklyn FROM site
), r AS (
  SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY units DESC, sku ASC) AS INTEGER) AS site_rank, sku, CAST(units AS BIGINT) AS units
  FROM l WHERE units IS NOT NULL
)
SELECT * FROM r WHERE site_rank <= 10
