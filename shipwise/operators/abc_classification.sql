-- ABC class by cumulative share of units ordered in the 90 days before the clock.
WITH lines AS (SELECT * FROM order_line QUALIFY row_number() OVER (PARTITION BY order_sku_id ORDER BY shipment_id) = 1),
u AS (SELECT sku, sum(quantity) AS units FROM lines
      WHERE created_at >= TIMESTAMP '2025-11-01' - INTERVAL 90 DAY AND created_at < TIMESTAMP '2025-11-01' AND quantity > 0
      GROUP BY sku HAVING sum(quantity) > 0),
c AS (SELECT sku, units, sum(units) OVER (ORDER BY units DESC, sku ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        / sum(units) OVER () AS cum_share FROM u)
SELECT sku, CAST(units AS BIGINT) AS units, CAST(cum_share AS DOUBLE) AS cum_share,
  CASE WHEN cum_share <= 0.80 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
