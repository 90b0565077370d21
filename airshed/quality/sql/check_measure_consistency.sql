-- Per site and physical rule, the readings checked and those that break it.
WITH verdicts AS (
    SELECT site_id, date_time,
           unnest(['no2_above_nox', 'pm2_5_above_pm10', 'negative_no2', 'rh_out_of_range']) AS rule,
           unnest([no2 > nox, pm2_5 > pm10, no2 < 0, rh NOT BETWEEN 0 AND 100]) AS bad
    FROM {{finite_readings}}
)
SELECT site_id, rule, count(*) AS checked_rows, count(*) FILTER (bad) AS bad_rows,
       max(date_time) FILTER (bad) AS last_bad_time
FROM verdicts
WHERE bad IS NOT NULL
GROUP BY ALL
