-- Stock rows with fewer than zero units.
SELECT id, sku, location_type_id, container_key, quantity FROM inventory_summary WHERE quantity < 0
