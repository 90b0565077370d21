-- Hourly NO2 with gaps of one to three hours bridged by a straight line.
WITH known AS (
    SELECT site_id, hour_start, no2, lead(no2) OVER series AS next_no2,
           date_diff('hour', hour_start, lead(hour_start) OVER series) AS distance
    FROM {{hourly_means}}
    WHERE no2 IS NOT NULL
    WINDOW series AS (PARTITION BY site_id ORDER BY hour_start)
)
SELECT site_id, hour_start, no2, false AS is_filled FROM known
UNION ALL
SELECT site_id, hour_start + to_hours(step), no2 + (next_no2 - no2) * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM known WHERE distance <= 4)
