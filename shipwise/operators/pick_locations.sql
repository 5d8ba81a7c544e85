-- Distinct addressed pick-bin entries (types 1 and 7) of catalogued SKUs.
SELECT DISTINCT inv.location_type_id, inv.sku, inv.container_key, inv.quantity
FROM inventory_summary inv
JOIN sku k ON k.sku = inv.sku
WHERE inv.location_type_id IN (1, 7)
  AND inv.id IN (SELECT inventory_summary_id FROM wh_storage_unit WHERE loc1 IS NOT NULL AND loc1 <> '')
