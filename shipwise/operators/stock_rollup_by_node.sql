-- Distinct stock rows and units beneath each storage node.
WITH RECURSIVE walk(node_id, cur, depth, path) AS (
  SELECT id, id, 0, [id] FROM wh_storage_unit
  UNION ALL
  SELECT w.node_id, p.id, w.depth + 1, list_append(w.path, p.id)
  FROM walk w
  JOIN wh_storage_unit a ON a.id = w.cur
  JOIN wh_storage_unit p ON a.parent_storage_unit_id = p.id
  WHERE NOT list_contains(w.path, p.id)
),
anc AS (SELECT node_id, cur AS ancestor_id FROM walk WHERE depth > 0),
d AS (
  SELECT DISTINCT anc.ancestor_id AS node_id, i.id, i.quantity
  FROM wh_storage_unit leaf
  JOIN inventory_summary i ON i.id = leaf.inventory_summary_id
  JOIN anc ON anc.node_id = leaf.id
)
SELECT node_id, CAST(count(*) AS BIGINT) AS stock_rows, CAST(sum(quantity) AS BIGINT) AS units FROM d GROUP BY node_id
