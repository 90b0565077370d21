-- Each site's monthly NO2 against the same month one year earlier.
WITH months AS {{monthly_no2}}
SELECT later.site_id, year(later.month_start)::INT AS year, month(later.month_start)::INT AS month,
       later.no2 AS mean_no2, earlier.no2 AS previous_no2,
       CASE WHEN earlier.no2 > 0 THEN later.no2 / earlier.no2 END AS no2_ratio
FROM months AS later
LEFT JOIN months AS earlier
    ON earlier.site_id = later.site_id AND earlier.month_start + INTERVAL 1 YEAR = later.month_start
