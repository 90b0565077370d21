-- The stations and the means of their readings inside every boundary file.
SELECT file_name, edition, replace(regexp_replace(file_name, '\.geojson$', ''), '_', ' ') AS area_name,
       count(DISTINCT site_id) AS station_count, count(reading_id) AS reading_count,
       avg(no2) AS mean_no2, avg(pm10) AS mean_pm10, avg(pm2_5) AS mean_pm2_5
FROM boundary_files
LEFT JOIN {{places_in_areas}} USING (file_name, edition)
LEFT JOIN stations USING (latitude, longitude)
LEFT JOIN {{finite_readings}} USING (site_id)
GROUP BY file_name, edition
