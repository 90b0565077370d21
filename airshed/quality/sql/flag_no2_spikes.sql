-- Readings more than eight median absolute deviations from the median of their site and hour of day.
WITH centred AS (
    SELECT *, median(no2::DOUBLE) OVER usual AS median_no2
    FROM {{no2_readings}}
    WINDOW usual AS (PARTITION BY site_id, hour(date_time))
    QUALIFY count(*) OVER usual >= 10
)
SELECT *, median(abs(no2 - median_no2)) OVER (PARTITION BY site_id, hour(date_time)) AS mad_no2
FROM centred
QUALIFY mad_no2 > 0 AND abs(no2 - median_no2) > 8 * mad_no2
