WITH entries AS (
    SELECT shipment_id, work_type_id, min(flagged_at) AS entered_at
    FROM exporting_flags WHERE work_type_id IS NOT NULL GROUP BY 1, 2
), exits AS (
    SELECT shipment_id, least(arg_max_null(imported_date, updated_at), arg_max_null(shipped_date, updated_at),
        min(updated_at) FILTER (is_cancelled = 1)) AS left_at
    FROM shipment GROUP BY 1
), stays AS (
    SELECT work_type_id, entered_at, CASE WHEN left_at < TIMESTAMP '2025-11-01' THEN left_at END AS left_at
    FROM entries JOIN exits USING (shipment_id)
    WHERE entered_at < TIMESTAMP '2025-11-01' AND (left_at IS NULL OR left_at > entered_at)
), days AS (
    SELECT work_type_id, CAST(entered_at AS DATE) AS day FROM stays
    UNION SELECT work_type_id, CAST(left_at AS DATE) FROM stays WHERE left_at IS NOT NULL
)
SELECT d.work_type_id, d.day,
    count(*) FILTER (CAST(entered_at AS DATE) = d.day) AS entered,
    count(*) FILTER (CAST(left_at AS DATE) = d.day) AS exited,
    count(*) FILTER (CAST(entered_at AS DATE) <= d.day AND (left_at IS NULL OR CAST(left_at AS DATE) > d.day)) AS waiting,
    avg(epoch_us(left_at) - epoch_us(entered_at)) FILTER (CAST(left_at AS DATE) = d.day) / 3600000000 AS avg_hours
FROM days d JOIN stays s ON s.work_type_id = d.work_type_id GROUP BY 1, 2
