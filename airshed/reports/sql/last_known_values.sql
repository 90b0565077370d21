-- The newest finite value per site and measure, and its age at the site's last reading.
SELECT site_id, measure, reading_id, date_time, value,
       (epoch_us(last_time) - epoch_us(date_time)) // 1000000 AS age_seconds
FROM {{measured_values}}
JOIN (SELECT site_id, max(date_time) AS last_time FROM readings GROUP BY site_id) USING (site_id)
WHERE date_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, measure ORDER BY date_time DESC, reading_id DESC) = 1
