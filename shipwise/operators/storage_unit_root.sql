-- The top node of each storage node's chain, or why the chain never reaches one.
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
SELECT l.node_id,
  CASE WHEN u.parent_storage_unit_id IS NULL THEN 'rooted' WHEN p.id IS NULL THEN 'dangling' ELSE 'loop' END AS status,
  CASE WHEN u.parent_storage_unit_id IS NULL THEN u.id END AS root_id,
  CASE WHEN u.parent_storage_unit_id IS NULL THEN u.name END AS root_name,
  CAST(l.depth AS INTEGER) AS depth
FROM last l JOIN wh_storage_unit u ON u.id = l.last_id
LEFT JOIN wh_storage_unit p ON p.id = u.parent_storage_unit_id
