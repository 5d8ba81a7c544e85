-- Share of shipped shipments leaving on or before their latest promised send date, per day.
WITH cur AS (SELECT * FROM shipment QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC) = 1),
p AS (SELECT shipment_id, CAST(max(expected_send_date) AS DATE) AS promised FROM proship_shipment_lookup
      WHERE expected_send_date IS NOT NULL GROUP BY shipment_id)
SELECT CAST(cur.shipped_date AS DATE) AS ship_day, CAST(count(*) AS BIGINT) AS shipped,
       CAST(count(*) FILTER (WHERE CAST(cur.shipped_date AS DATE) <= p.promised) AS BIGINT) AS on_time,
       count(*) FILTER (WHERE CAST(cur.shipped_date AS DATE) <= p.promised) / count(*) AS on_time_rate
FROM cur JOIN p ON cur.shipment_id = p.shipment_id
WHERE cur.shipped_date IS NOT NULL
GROUP BY 1
