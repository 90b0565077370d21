-- Runs of at least six equal NO2 values, each at most an hour after the one before.
WITH series AS (
    SELECT site_id, date_time, arg_max(no2, reading_id) AS no2 FROM {{no2_readings}} GROUP BY ALL
), marked AS (
    SELECT *, no2 = lag(no2) OVER site AND date_time <= lag(date_time) OVER site + INTERVAL 1 HOUR AS goes_on
    FROM series
    WINDOW site AS (PARTITION BY site_id ORDER BY date_time)
), numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY site_id ORDER BY date_time) AS run FROM marked
)
SELECT site_id, min(date_time) AS run_start, max(date_time) AS run_end, count(*) AS reading_count, min(no2) AS no2
FROM numbered
GROUP BY site_id, run
HAVING count(*) >= 6
