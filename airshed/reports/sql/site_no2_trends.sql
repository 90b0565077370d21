-- The median yearly slope between any two monthly means of a site with at least six.
WITH months AS {{monthly_no2}},
slopes AS (
    SELECT site_id, median((b.no2 - a.no2) / date_diff('month', a.month_start, b.month_start) * 12) AS slope_per_year
    FROM months AS a JOIN months AS b USING (site_id)
    WHERE a.month_start < b.month_start
    GROUP BY site_id
)
SELECT site_id, count(*) AS month_count, min(month_start) AS first_month, max(month_start) AS last_month, slope_per_year
FROM months JOIN slopes USING (site_id)
GROUP BY site_id, slope_per_year
HAVING count(*) >= 6
