-- Every reading with its station and that station's lowest constituency.
SELECT reading_id, site_id, date_time, station_name, latitude, longitude, constituency_id, constituency_name,
       nox, no2, "no", pm10, o3, temperature, nvpm10, vpm10,
       nvpm2_5, vpm2_5, pm2_5, co, rh, pressure, so2
FROM {{readings_without_nan}}
LEFT JOIN stations USING (site_id)
LEFT JOIN (SELECT * FROM {{home_constituencies}} WHERE edition = 2010) USING (site_id)
LEFT JOIN constituencies USING (constituency_id)
