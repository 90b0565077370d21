-- NO2 by constituency, year and month at five levels of detail.
WITH placed AS (
    SELECT site_id, constituency_id, year(date_time)::INT AS year, month(date_time)::INT AS month, no2
    FROM {{finite_readings}} JOIN {{home_constituencies}} USING (site_id)
    WHERE edition = 2010 AND date_time IS NOT NULL
)
SELECT CASE grouping(constituency_id, year, month)
           WHEN 0 THEN 'area_month' WHEN 1 THEN 'area_year' WHEN 3 THEN 'area' WHEN 5 THEN 'year' ELSE 'all'
       END AS grain,
       constituency_id, year, month, count(*) AS reading_count, count(DISTINCT site_id) AS site_count,
       avg(no2) AS mean_no2, max(no2) AS max_no2
FROM placed
GROUP BY GROUPING SETS ((constituency_id, year, month), (constituency_id, year), (constituency_id), (year), ())
HAVING count(*) > 0
