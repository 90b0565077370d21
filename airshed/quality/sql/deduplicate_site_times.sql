-- The reading with the highest id at each site and time, and whether the others differ from it.
SELECT site_id, date_time, reading_id, count(*) OVER copies AS copy_count,
       count(DISTINCT (nox, no2, "no", pm10, o3, temperature, nvpm10, vpm10,
       nvpm2_5, vpm2_5, pm2_5, co, rh, pressure, so2)) OVER copies > 1 AS conflicting,
       * EXCLUDE (site_id, date_time, reading_id)
FROM {{readings_without_nan}}
WHERE date_time IS NOT NULL
WINDOW copies AS (PARTITION BY site_id, date_time)
QUALIFY reading_id = max(reading_id) OVER copies
