-- Tasks that no transaction names.
SELECT id AS task_id,
  (started_date IS NOT NULL AND completed_date IS NULL AND cancelled_date IS NULL) AS is_live
FROM inventory_work_queue w
WHERE NOT EXISTS (SELECT 1 FROM inventory_transaction t WHERE t.inventory_work_queue_id = w.id)
