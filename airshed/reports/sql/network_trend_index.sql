-- Monthly levels after ten alternating estimates of month levels and site offsets.
WITH RECURSIVE fits(pass, site_id, month_start, no2, site_offset) AS (
    SELECT 1, site_id, month_start, no2, 0::DOUBLE FROM {{monthly_no2}}
    UNION ALL
    SELECT pass + 1, site_id, month_start, no2, avg(no2 - level) OVER (PARTITION BY site_id)
    FROM (SELECT *, avg(no2 - site_offset) OVER (PARTITION BY month_start) AS level FROM fits)
    WHERE pass < 10
)
SELECT month_start, count(*) AS site_count, avg(no2) AS plain_no2, avg(no2 - site_offset) AS adjusted_no2
FROM fits
WHERE pass = 10
GROUP BY month_start
