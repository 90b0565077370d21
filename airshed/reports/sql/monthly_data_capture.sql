-- The hours that a site covered in every month from its first to its last.
WITH hours AS (SELECT *, date_trunc('month', hour_start)::DATE AS month_start FROM {{hourly_means}}),
months AS (
    SELECT site_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM hours
    GROUP BY site_id
)
SELECT site_id, month_start, 24 * day(last_day(month_start)) AS expected_hours,
       count(hour_start) AS reported_hours, count(no2) AS no2_hours, no2_hours / expected_hours AS no2_capture
FROM months LEFT JOIN hours USING (site_id, month_start)
GROUP BY site_id, month_start
