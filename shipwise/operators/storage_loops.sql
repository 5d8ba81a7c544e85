-- Storage nodes whose parent chain returns to themselves, with the loop length.
WITH RECURSIVE walk(node_id, cur, depth, path) AS (
  SELECT id, id, 0, [id] FROM wh_storage_unit
  UNION ALL
  SELECT w.node_id, p.id, w.depth + 1, list_append(w.path, p.id)
  FROM walk w
  JOIN wh_storage_unit a ON a.id = w.cur
  JOIN wh_storage_unit p ON a.parent_storage_unit_id = p.id
  WHERE NOT list_contains(w.path, p.id)
),
last AS (SELECT node_id, arg_max(cur, depth) AS last_id, max(depth) AS depth FROM walk GROUP BY node_id)
SELECT l.node_id, CAST(l.depth + 1 AS INTEGER) AS loop_length
FROM last l JOIN wh_storage_unit u ON u.id = l.last_id
WHERE u.parent_storage_unit_id = l.node_id
