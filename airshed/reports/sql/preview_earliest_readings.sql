-- The first 15 readings in time order.
SELECT row_number() OVER (ORDER BY date_time NULLS LAST, reading_id) AS row_no, reading_id, site_id, date_time,
       strftime(date_time, '%Y-%m-%d %H:%M:%S') AS time_text, * EXCLUDE (reading_id, site_id, date_time)
FROM {{readings_without_nan}}
QUALIFY row_no <= 15
