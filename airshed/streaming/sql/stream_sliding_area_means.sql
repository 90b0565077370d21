-- NO2 per redrawn constituency in 8-hour windows that start every hour.
SELECT constituency_id, date_trunc('hour', date_time) - to_hours(back) AS window_start,
       count(*) AS message_count, avg(no2) AS mean_no2, max(no2) AS max_no2
FROM (SELECT *, unnest(range(8)) AS back FROM {{messages}} WHERE date_time IS NOT NULL AND isfinite(no2))
JOIN {{home_constituencies}} USING (site_id)
WHERE edition = 2024
GROUP BY ALL
