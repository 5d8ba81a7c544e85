-- Start-to-completion hours of finished tasks per work type.
SELECT work_type_id, CAST(count(*) AS BIGINT) AS tasks,
  avg((epoch_us(completed_date) - epoch_us(started_date)) / 3600000000.0) AS avg_hours,
  max((epoch_us(completed_date) - epoch_us(started_date)) / 3600000000.0) AS max_hours
FROM inventory_work_queue
WHERE started_date IS NOT NULL AND completed_date IS NOT NULL AND cancelled_date IS NULL
  AND completed_date >= started_date
GROUP BY work_type_id
