-- The agreement of hourly NO2 between stations up to 2 km apart that share at least 24 hours.
WITH hours AS (SELECT * FROM {{hourly_means}} WHERE no2 IS NOT NULL)
SELECT a.site_id AS site_a, b.site_id AS site_b, distance_km, count(*) AS shared_hours,
       CASE WHEN min(a.no2) < max(a.no2) AND min(b.no2) < max(b.no2) THEN corr(a.no2, b.no2) END AS correlation,
       avg(abs(a.no2 - b.no2)) AS mean_abs_difference
FROM {{station_distances}} AS pair
JOIN hours AS a ON a.site_id = pair.site_id
JOIN hours AS b ON b.site_id = pair.neighbour_id AND b.hour_start = a.hour_start
WHERE distance_km <= 2 AND pair.site_id < pair.neighbour_id
GROUP BY ALL
HAVING count(*) >= 24
