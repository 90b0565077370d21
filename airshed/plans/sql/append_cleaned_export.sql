-- Site years of the readings together with the cleaned export.
WITH appended AS (
    SELECT reading_id, site_id, date_time, no2 FROM readings
    UNION ALL
    SELECT reading_id, site_id, date_time, no2::FLOAT FROM {{clean_and_crop_readings}}
)
SELECT site_id, year(date_time)::INT AS year, count(*) AS reading_count,
       min(reading_id) AS min_reading_id, max(reading_id) AS max_reading_id,
       avg(no2) FILTER (isfinite(no2)) AS mean_no2
FROM appended
GROUP BY ALL
