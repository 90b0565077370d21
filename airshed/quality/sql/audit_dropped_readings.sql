-- What the cleaning does with each site's raw rows.
SELECT site_id,
       CASE WHEN site_id IS NULL THEN 'no_site'
            WHEN date_time IS NULL OR date_time = '' THEN 'no_time'
            WHEN utc_time IS NULL THEN 'unreadable_time'
            WHEN utc_time < TIMESTAMP '2015-01-01' THEN 'before_crop'
            WHEN utc_time > TIMESTAMP '2023-10-22' THEN 'after_crop'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count
FROM {{timed_raw_readings}}
GROUP BY ALL
