-- Units, capacity and over-capacity bins per location type.
SELECT location_type_id, CAST(count(*) AS BIGINT) AS bins,
  CAST(count(*) FILTER (WHERE loc_max_units > 0) AS BIGINT) AS rated_bins,
  CAST(coalesce(sum(quantity) FILTER (WHERE loc_max_units > 0), 0) AS BIGINT) AS units,
  CAST(coalesce(sum(loc_max_units) FILTER (WHERE loc_max_units > 0), 0) AS BIGINT) AS capacity,
  CAST(count(*) FILTER (WHERE loc_max_units > 0 AND quantity > loc_max_units) AS BIGINT) AS over_capacity_bins,
  CASE WHEN coalesce(sum(loc_max_units) FILTER (WHERE loc_max_units > 0), 0) = 0 THEN NULL
       ELSE coalesce(sum(quantity) FILTER (WHERE loc_max_units > 0), 0) / sum(loc_max_units) FILTER (WHERE loc_max_units > 0) END AS utilization
FROM inventory_summary GROUP BY location_type_id
