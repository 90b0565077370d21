-- Each site's NOx after ten passes of dropping values more than three deviations from the mean.
-- The small margin keeps a value at exactly three deviations from being lost to rounding.
WITH RECURSIVE kept(pass, site_id, nox) AS (
    SELECT 0, site_id, nox::DOUBLE FROM readings WHERE isfinite(nox)
    UNION ALL
    SELECT pass + 1, site_id, nox
    FROM kept
    WHERE pass < 10
    WINDOW site AS (PARTITION BY site_id)
    QUALIFY abs(nox - avg(nox) OVER site) <= 3.000000000003 * stddev_pop(nox) OVER site
            OR min(nox) OVER site = max(nox) OVER site
)
SELECT site_id, count(*) FILTER (pass = 0) AS value_count, count(*) FILTER (pass = 10) AS kept_count,
       avg(nox) FILTER (pass = 10) AS baseline_nox, stddev_pop(nox) FILTER (pass = 10) AS spread_nox
FROM kept
GROUP BY site_id
