-- Each listed station's message with the latest time.
SELECT site_id, station_name, message_id, date_time,
       nox, no2, "no", pm10, o3, temperature, nvpm10, vpm10,
       nvpm2_5, vpm2_5, pm2_5, co, rh, pressure, so2
FROM {{messages}} JOIN stations USING (site_id)
WHERE date_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY date_time DESC, message_id DESC) = 1
