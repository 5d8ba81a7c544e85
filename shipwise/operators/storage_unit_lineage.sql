-- Parent and grandparent ids and names of each stock-holding storage unit.
SELECT u.id, u.inventory_summary_id, u.parent_storage_unit_id AS parent_id, p.name AS parent_name,
       p.parent_storage_unit_id AS grandparent_id, g.name AS grandparent_name
FROM wh_storage_unit u
LEFT JOIN wh_storage_unit p ON u.parent_storage_unit_id = p.id
LEFT JOIN wh_storage_unit g ON p.parent_storage_unit_id = g.id
WHERE u.inventory_summary_id IS NOT NULL
