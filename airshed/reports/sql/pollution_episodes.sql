-- Runs of at least three consecutive hours with NO2 above 100.
WITH high AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY site_id ORDER BY hour_start)) AS episode
    FROM {{hourly_means}}
    WHERE no2 > 100
)
SELECT site_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hour_count,
       max(no2) AS peak_no2, first(hour_start ORDER BY no2 DESC, hour_start) AS peak_hour, avg(no2) AS mean_no2
FROM high
GROUP BY site_id, episode
HAVING count(*) >= 3
