-- Pick-bin stock held by no addressed storage unit.
SELECT id, sku, location_type_id, container_key, quantity FROM inventory_summary
WHERE location_type_id IN (1, 7)
  AND id NOT IN (SELECT inventory_summary_id FROM wh_storage_unit
                 WHERE loc1 IS NOT NULL AND loc1 <> '' AND inventory_summary_id IS NOT NULL)
