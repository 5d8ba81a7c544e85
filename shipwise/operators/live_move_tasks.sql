-- Live container tasks that move stock.
SELECT id AS task_id, container_key, sku, quantity, work_type_id, end_location, started_date
FROM inventory_work_queue
WHERE started_date IS NOT NULL AND completed_date IS NULL AND cancelled_date IS NULL
  AND (end_location IS NOT NULL OR work_type_id IN (1, 4, 9, 10))
