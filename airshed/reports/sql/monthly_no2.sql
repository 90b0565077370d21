-- Each site's mean NO2 per calendar month.
SELECT site_id, date_trunc('month', date_time)::DATE AS month_start, avg(no2) AS no2
FROM {{no2_readings}}
GROUP BY ALL
