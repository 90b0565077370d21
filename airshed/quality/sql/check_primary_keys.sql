-- Reading ids that occur more than once in the readings and the feed together.
WITH stacked AS (
    SELECT *, true AS is_stored FROM {{readings_without_nan}}
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM {{deliveries_without_nan}}
)
SELECT reading_id, count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS feed_rows,
       count(DISTINCT (site_id, date_time, nox, no2, "no", pm10, o3, temperature, nvpm10, vpm10,
       nvpm2_5, vpm2_5, pm2_5, co, rh, pressure, so2)) AS variant_count
FROM stacked
WHERE reading_id IS NOT NULL
GROUP BY reading_id
HAVING count(*) > 1
