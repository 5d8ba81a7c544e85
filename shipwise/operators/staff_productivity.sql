-- Transactions and tasks completed per known staff member per day.
WITH tx AS (SELECT DISTINCT * FROM inventory_transaction)
SELECT tx.completed_admin_id AS admin_id, CAST(tx.created_at AS DATE) AS day,
  CAST(count(DISTINCT tx.id) AS BIGINT) AS transactions,
  CAST(count(DISTINCT tx.inventory_work_queue_id) AS BIGINT) AS tasks
FROM tx JOIN administrators a ON tx.completed_admin_id = a.id
GROUP BY 1, 2
