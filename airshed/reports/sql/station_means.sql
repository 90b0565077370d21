-- Particle means per station name over all readings.
SELECT station_name, avg(pm2_5) AS mean_pm2_5, avg(vpm2_5) AS mean_vpm2_5
FROM {{finite_readings}} JOIN stations USING (site_id)
GROUP BY station_name
