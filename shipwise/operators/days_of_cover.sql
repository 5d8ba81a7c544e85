-- Days of cover of each product's site stock at its average daily demand over 28 days.
WITH lines AS (SELECT * FROM order_line QUALIFY row_number() OVER (PARTITION BY order_sku_id ORDER BY shipment_id) = 1), site AS (
  SELECT sku,
    sum(CASE WHEN location_type_id = 6 THEN quantity END) AS reno,
    sum(CASE WHEN location_type_id = 8 THEN quantity END) AS indy,
    sum(CASE WHEN location_type_id = 9 THEN quantity END) AS indy_putaway,
    sum(CASE WHEN location_type_id IN (1, 2, 3, 4, 7) THEN quantity END) AS brooklyn
  FROM inventory_summary
  WHERE loc_max_units <> 0 AND sku IS NOT NULL AND location_type_id IN (1, 2, 3, 4, 6, 7, 8, 9)
  GROUP BY sku
),
d AS (SELECT sku, sum(quantity) AS units FROM lines
      WHERE created_at >= TIMESTAMP '2025-11-01' - INTERVAL 28 DAY AND created_at < TIMESTAMP '2025-11-01' GROUP BY sku),
j AS (SELECT site.sku,
        CAST(coalesce(reno, 0) + coalesce(indy, 0) + coalesce(indy_putaway, 0) + coalesce(brooklyn, 0) AS BIGINT) AS available_units,
        coalesce(d.units, 0) / 28.0 AS daily_demand
      FROM site LEFT JOIN d ON site.sku = d.sku)
SELECT sku, available_units, CAST(daily_demand AS DOUBLE) AS daily_demand,
  CASE WHEN daily_demand = 0 THEN NULL ELSE available_units / daily_demand END AS days_of_cover
FROM j
