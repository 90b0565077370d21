-- Means per site by hour of the London clock, weekends apart.
SELECT site_id, isodow(local_time) >= 6 AS is_weekend, hour(local_time)::INT AS local_hour,
       count(*) AS reading_count, avg(no2) AS mean_no2, avg(pm2_5) AS mean_pm2_5, avg(vpm2_5) AS mean_vpm2_5
FROM (SELECT *, timezone('Europe/London', timezone('UTC', date_time)) AS local_time FROM {{finite_readings}})
WHERE date_time IS NOT NULL
GROUP BY ALL
