-- Back-ordered open shipment lines and each site holding enough units to supply them.
WITH cur AS (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1), lines AS (SELECT * FROM order_line QUALIFY row_number() OVER (PARTITION BY order_sku_id ORDER BY shipment_id) = 1), site AS (
  SELECT sku,
    sum(CASE WHEN location_type_id = 6 THEN quantity END) AS reno,
    sum(CASE WHEN location_type_id = 8 THEN quantity END) AS indy,
    sum(CASE WHEN location_type_id = 9 THEN quantity END) AS indy_putaway,
    sum(CASE WHEN location_type_id IN (1, 2, 3, 4, 7) THEN quantity END) AS brooklyn
  FROM inventory_summary
  WHERE loc_max_units <> 0 AND sku IS NOT NULL AND location_type_id IN (1, 2, 3, 4, 6, 7, 8, 9)
  GROUP BY sku
),
d AS (SELECT l.shipment_id, l.sku, sum(coalesce(l.quantity, 0)) AS need
      FROM lines l JOIN cur ON l.shipment_id = cur.shipment_id
      WHERE cur.is_backorder = 1 AND cur.shipped_date IS NULL AND cur.is_cancelled = 0
      GROUP BY l.shipment_id, l.sku),
o AS (
  SELECT d.shipment_id, d.sku, 'Reno' AS site, d.need, site.reno AS units FROM d JOIN site ON d.sku = site.sku
  UNION ALL SELECT d.shipment_id, d.sku, 'Indy', d.need, site.indy FROM d JOIN site ON d.sku = site.sku
  UNION ALL SELECT d.shipment_id, d.sku, 'Indy Putaway', d.need, site.indy_putaway FROM d JOIN site ON d.sku = site.sku
  UNION ALL SELECT d.shipment_id, d.sku, 'Brooklyn', d.need, site.brooklyn FROM d JOIN site ON d.sku = site.sku
)
SELECT shipment_id, sku, site, CAST(need AS BIGINT) AS units_needed, CAST(units AS BIGINT) AS site_units
FROM o WHERE need > 0 AND units >= need
