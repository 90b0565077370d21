-- The readings that hold each year's record of each measure.
SELECT year(date_time)::INT AS year, measure, reading_id, site_id, station_name, date_time, value AS peak_value
FROM {{measured_values}} LEFT JOIN stations USING (site_id)
WHERE date_time IS NOT NULL
QUALIFY value = max(value) OVER (PARTITION BY year(date_time), measure)
