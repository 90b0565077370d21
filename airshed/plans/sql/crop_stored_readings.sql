-- Site years of the readings within the study period.
SELECT site_id, year(date_time)::INT AS year, count(*) AS reading_count,
       min(reading_id) AS min_reading_id, max(reading_id) AS max_reading_id,
       avg(no2) FILTER (isfinite(no2)) AS mean_no2
FROM readings
WHERE date_time BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2023-10-22'
GROUP BY ALL
