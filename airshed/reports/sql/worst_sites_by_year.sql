-- Each year's ten listed stations with the highest mean NO2, of those with at least 24 values.
WITH site_years AS (
    SELECT site_id, year(date_time)::INT AS year, count(*) AS value_count, avg(no2) AS mean_no2
    FROM {{no2_readings}}
    GROUP BY ALL
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY mean_no2 DESC, site_id))::INT AS place,
       site_id, station_name, value_count, mean_no2
FROM site_years JOIN stations USING (site_id)
WHERE value_count >= 24
QUALIFY place <= 10
