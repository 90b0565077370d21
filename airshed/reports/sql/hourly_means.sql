-- Each site's means per clock hour that has a reading.
SELECT site_id, date_trunc('hour', date_time) AS hour_start,
       avg(no2) AS no2, avg(o3) AS o3, avg(pm10) AS pm10, avg(pm2_5) AS pm2_5
FROM {{finite_readings}}
WHERE date_time IS NOT NULL
GROUP BY ALL
