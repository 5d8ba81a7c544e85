-- Size-and-colour label per product, leaving out colours that are HTML spaces.
SELECT sku,
       CASE WHEN upper(color) LIKE '%NBSP%' OR color LIKE '%#160%' THEN sze
            ELSE sze || ' ' || color END AS description,
       inventory AS master_inventory
FROM sku
