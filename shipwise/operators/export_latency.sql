-- Hours from authorization to export per authorization day.
WITH cur AS (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1)
SELECT CAST(authorized AS DATE) AS auth_day, CAST(count(*) AS BIGINT) AS exported,
       avg((epoch_us(imported_date) - epoch_us(authorized)) / 3600000000.0) AS avg_hours,
       max((epoch_us(imported_date) - epoch_us(authorized)) / 3600000000.0) AS max_hours
FROM cur WHERE authorized IS NOT NULL AND imported_date IS NOT NULL
GROUP BY 1
