-- Live tasks started at least seven days before the clock.
SELECT id AS task_id, container_key, sku, work_type_id, started_date,
       (epoch_us(TIMESTAMP '2025-11-01') - epoch_us(started_date)) / 86400000000.0 AS age_days
FROM inventory_work_queue
WHERE started_date IS NOT NULL AND completed_date IS NULL AND cancelled_date IS NULL
  AND started_date <= TIMESTAMP '2025-11-01' - INTERVAL 7 DAY
