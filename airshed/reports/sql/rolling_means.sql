-- Trailing 8-hour ozone and 24-hour PM2.5 means.
SELECT site_id, hour_start,
       count(o3) OVER eight AS o3_hours, CASE WHEN o3_hours >= 6 THEN avg(o3) OVER eight END AS o3_8h,
       count(pm2_5) OVER full_day AS pm2_5_hours,
       CASE WHEN pm2_5_hours >= 18 THEN avg(pm2_5) OVER full_day END AS pm2_5_24h
FROM {{hourly_means}}
WINDOW eight AS (PARTITION BY site_id ORDER BY hour_start RANGE INTERVAL 7 HOUR PRECEDING),
       full_day AS (PARTITION BY site_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
