-- Runs of unreported hours between two reported hours of a site.
SELECT site_id, hour_start + INTERVAL 1 HOUR AS gap_start,
       lead(hour_start) OVER (PARTITION BY site_id ORDER BY hour_start) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours
FROM {{hourly_means}}
QUALIFY missing_hours > 0
