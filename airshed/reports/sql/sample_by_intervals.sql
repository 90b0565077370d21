-- Means of the nitrogen oxides per site in buckets of six sizes.
SELECT bucket_size, site_id,
       if(unit IS NULL, time_bucket(INTERVAL 6 HOUR, date_time), date_trunc(unit, date_time)) AS bucket_start,
       count(*) AS reading_count, avg(nox) AS avg_nox, avg(no2) AS avg_no2, avg("no") AS avg_no
FROM (SELECT *, unnest(['6h', '1d', '1w', '1M', '3M', '1y']) AS bucket_size,
             unnest([NULL, 'day', 'week', 'month', 'quarter', 'year']) AS unit
      FROM {{finite_readings}})
WHERE date_time IS NOT NULL
GROUP BY ALL
