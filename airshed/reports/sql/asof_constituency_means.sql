-- Yearly means per constituency under the membership and the name in force for each reading.
WITH names AS (
    SELECT * FROM constituency_versions
    WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY constituency_id, created_at ORDER BY version_id DESC) = 1
)
SELECT v.constituency_id, constituency_name, year(date_time)::INT AS year, count(*) AS reading_count,
       count(DISTINCT r.site_id) AS site_count, avg(no2) AS mean_no2, avg(pm2_5) AS mean_pm2_5
FROM {{finite_readings}} AS r
ASOF JOIN {{dated_station_versions}} AS v ON r.site_id = v.site_id AND r.date_time > v.created_at
ASOF LEFT JOIN names AS n ON v.constituency_id = n.constituency_id AND r.date_time > n.created_at
WHERE v.constituency_id IS NOT NULL
GROUP BY ALL
