-- Each message with both ids and a time from 2015 on, once.
SELECT * FROM {{messages}}
WHERE reading_id IS NOT NULL AND site_id IS NOT NULL AND date_time >= TIMESTAMP '2015-01-01'
