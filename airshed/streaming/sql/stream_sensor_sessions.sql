-- Each site's stretches of messages without a silence of three hours.
WITH marked AS (
    SELECT site_id, received_at,
           received_at < lag(received_at) OVER (PARTITION BY site_id ORDER BY received_at) + INTERVAL 3 HOUR AS goes_on
    FROM {{messages}}
    WHERE site_id IS NOT NULL
), numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY site_id ORDER BY received_at) AS session_no FROM marked
)
SELECT site_id, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS message_count
FROM numbered
GROUP BY site_id, session_no
