-- Delays, repeats and disorder of each site's messages.
WITH delayed AS (
    SELECT site_id, count(*) - 1 AS repeats, (epoch_us(received_at) - epoch_us(date_time)) / 1e6 AS delay,
           date_time < max(date_time) OVER (PARTITION BY site_id ORDER BY message_id) AS out_of_order
    FROM reading_feed
    WHERE site_id IS NOT NULL AND date_time IS NOT NULL
    GROUP BY site_id, message_id, received_at, date_time
)
SELECT site_id, count(*) AS message_count, sum(repeats)::BIGINT AS repeat_count,
       median(delay) AS median_delay_seconds, max(delay) AS max_delay_seconds,
       count(*) FILTER (delay > 7200) AS late_count, count(*) FILTER (out_of_order) AS out_of_order_count
FROM delayed
GROUP BY site_id
