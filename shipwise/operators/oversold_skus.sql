-- Products whose units on open shipments exceed their units at the four sites.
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
d AS (SELECT l.sku, sum(l.quantity) AS open_units FROM lines l JOIN cur ON l.shipment_id = cur.shipment_id
      WHERE cur.shipped_date IS NULL AND cur.is_cancelled = 0 AND l.quantity IS NOT NULL GROUP BY l.sku),
j AS (SELECT d.sku, CAST(d.open_units AS BIGINT) AS open_units,
        CAST(coalesce(site.reno, 0) + coalesce(site.indy, 0) + coalesce(site.indy_putaway, 0) + coalesce(site.brooklyn, 0) AS BIGINT) AS available_units
      FROM d LEFT JOIN site ON d.sku = site.sku)
SELECT sku, open_units, available_units, open_units - available_units AS shortfall FROM j WHERE open_units > available_units
