-- Yearly NO2 per area, by each sensor's position and the boundaries in force at the time.
SELECT file_name, edition, year(date_time)::INT AS year, count(DISTINCT site_id) AS site_count,
       count(*) AS reading_count, avg(no2) FILTER (isfinite(no2)) AS mean_no2
FROM {{asof_join_stations}} JOIN {{places_in_areas}} USING (latitude, longitude)
WHERE edition = if(date_time < TIMESTAMP '2024-06-01', 2010, 2024)
GROUP BY ALL
