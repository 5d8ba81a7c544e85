-- Moving stock per dock node with the oldest live move on it.
WITH t AS (
  SELECT * FROM inventory_work_queue
  WHERE started_date IS NOT NULL AND completed_date IS NULL AND cancelled_date IS NULL
    AND (end_location IS NOT NULL OR work_type_id IN (1, 4, 9, 10))
), m AS (
  SELECT i.id, i.quantity, min(t.started_date) AS oldest
  FROM inventory_summary i JOIN t ON t.container_key = i.container_key AND t.sku = i.sku
  WHERE i.location_type_id = 11 AND i.quantity > 0
  GROUP BY i.id, i.quantity
), p AS (
  SELECT DISTINCT coalesce(par.name, 'IN TRANSIT') AS dock, m.id, m.quantity, m.oldest
  FROM m JOIN wh_storage_unit w ON w.inventory_summary_id = m.id
  LEFT JOIN wh_storage_unit par ON w.parent_storage_unit_id = par.id
)
SELECT dock, CAST(count(*) AS BIGINT) AS stock_rows, CAST(sum(quantity) AS BIGINT) AS units,
  min(oldest) AS oldest_start,
  (epoch_us(TIMESTAMP '2025-11-01') - epoch_us(min(oldest))) / 86400000000.0 AS max_age_days
FROM p GROUP BY dock
