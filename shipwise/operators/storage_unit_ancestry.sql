-- Every ancestor of every storage node at any depth, stopping at revisited nodes.
WITH RECURSIVE walk(node_id, cur, depth, path) AS (
  SELECT id, id, 0, [id] FROM wh_storage_unit
  UNION ALL
  SELECT w.node_id, p.id, w.depth + 1, list_append(w.path, p.id)
  FROM walk w
  JOIN wh_storage_unit a ON a.id = w.cur
  JOIN wh_storage_unit p ON a.parent_storage_unit_id = p.id
  WHERE NOT list_contains(w.path, p.id)
)
SELECT node_id, cur AS ancestor_id, CAST(depth AS INTEGER) AS depth FROM walk WHERE depth > 0
