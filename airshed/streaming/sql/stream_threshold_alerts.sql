-- Alerts from a value above 100 to the first later one below 80.
WITH series AS (
    SELECT site_id, date_time, arg_max(no2, message_id) AS no2
    FROM {{on_time_messages}}
    WHERE isfinite(no2)
    GROUP BY ALL
), with_next_low AS (
    SELECT *, min(if(no2 < 80, date_time, NULL)) OVER (PARTITION BY site_id ORDER BY date_time DESC) AS closed_at
    FROM series
), with_first_high AS (
    SELECT *, min(if(no2 > 100, date_time, NULL)) OVER (PARTITION BY site_id, closed_at) AS opened_at
    FROM with_next_low
    WHERE no2 >= 80
)
SELECT site_id, opened_at, closed_at, count(*) AS value_count, max(no2) AS peak_no2
FROM with_first_high
WHERE date_time >= opened_at
GROUP BY ALL
