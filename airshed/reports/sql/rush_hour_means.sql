-- Particle means per station name in the hour from 08:00 UTC in 2022.
SELECT station_name, avg(pm2_5) AS mean_pm2_5, avg(vpm2_5) AS mean_vpm2_5
FROM {{finite_readings}} JOIN stations USING (site_id)
WHERE year(date_time) = 2022 AND hour(date_time) = 8
GROUP BY station_name
