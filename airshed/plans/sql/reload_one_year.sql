-- Site years of the readings once 2022 has been replaced from the raw export.
WITH reloaded AS (
    SELECT reading_id, site_id, date_time, no2 FROM readings WHERE year(date_time) IS DISTINCT FROM 2022
    UNION ALL
    SELECT reading_id, site_id, date_time, no2::FLOAT FROM {{clean_and_crop_readings}} WHERE year(date_time) = 2022
)
SELECT site_id, year(date_time)::INT AS year, count(*) AS reading_count,
       min(reading_id) AS min_reading_id, max(reading_id) AS max_reading_id,
       avg(no2) FILTER (isfinite(no2)) AS mean_no2
FROM reloaded
GROUP BY ALL
