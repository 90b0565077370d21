-- The first, last, lowest and highest NO2 reading of each site and week.
SELECT reading_id, site_id, date_trunc('week', date_time)::DATE AS week_start, date_time, no2
FROM {{no2_readings}}
WINDOW site_week AS (PARTITION BY site_id, date_trunc('week', date_time))
QUALIFY 1 IN (row_number() OVER (site_week ORDER BY date_time, reading_id),
              row_number() OVER (site_week ORDER BY date_time DESC, reading_id DESC),
              row_number() OVER (site_week ORDER BY no2, date_time, reading_id),
              row_number() OVER (site_week ORDER BY no2 DESC, date_time, reading_id))
