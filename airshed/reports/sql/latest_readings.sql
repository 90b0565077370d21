-- Each site's newest reading that has a time.
SELECT * FROM readings
WHERE date_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY date_time DESC, reading_id DESC) = 1
