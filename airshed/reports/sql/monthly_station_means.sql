-- Monthly means of the nitrogen oxides at the sites of one name.
SELECT month(date_time)::INT AS month, year(date_time)::INT AS year,
       avg(nox) AS avg_nox, avg(no2) AS avg_no2, avg("no") AS avg_no
FROM {{finite_readings}} JOIN stations USING (site_id)
WHERE station_name = 'Orrowmere Gate' AND date_time IS NOT NULL
GROUP BY ALL
ORDER BY month DESC, year DESC
