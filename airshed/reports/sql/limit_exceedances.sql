-- Per site and year, hours with NO2 above 200 and valid days with PM10 above 50.
WITH hours AS (SELECT *, year(hour_start)::INT AS year FROM {{hourly_means}}),
valid_days AS (
    SELECT site_id, year, avg(pm10) AS pm10 FROM hours GROUP BY site_id, year, hour_start::DATE HAVING count(pm10) >= 18
), no2_years AS (
    SELECT site_id, year, count(no2) AS no2_hours, count(*) FILTER (no2 > 200) AS no2_hours_over, avg(no2) AS annual_no2
    FROM hours
    GROUP BY ALL
)
SELECT no2_years.*, count(pm10) AS pm10_days, count(*) FILTER (pm10 > 50) AS pm10_days_over
FROM no2_years LEFT JOIN valid_days USING (site_id, year)
GROUP BY ALL
