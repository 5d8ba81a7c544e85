-- Authorization date text, time text (hour, month number, seconds, AM/PM) and age in days.
WITH cur AS (
  SELECT * FROM shipment
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1
), us AS (
  SELECT shipment_id, authorized,
         epoch_us(TIMESTAMP '2025-11-01 00:00:00') - epoch_us(authorized) AS us
  FROM cur
)
SELECT shipment_id,
       strftime(authorized, '%m/%d/%y') AS authorized_date,
       CAST(CAST(sign(us) * ((abs(us) + 432000000) // 864000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS age_in_days,
       strftime(authorized, '%I:%m:%S %p') AS authorized_time
FROM us
