-- The NO2 value of each listed site's newest reading.
SELECT station_name, no2
FROM {{readings_without_nan}} JOIN stations USING (site_id)
WHERE date_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY date_time DESC, reading_id DESC) = 1
