-- Particle means per name of an assigned station, from the distinct good lines within the study period.
WITH kept AS (
    SELECT DISTINCT * EXCLUDE (file_name), year(date_time) = 2022 AND hour(date_time) = 8 AS rush
    FROM {{export_lines}}
    WHERE good AND reading_id IS NOT NULL AND date_time BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2023-10-22'
)
SELECT station_name, count(*) AS reading_count,
       avg(pm2_5::FLOAT) AS mean_pm2_5, avg(vpm2_5::FLOAT) AS mean_vpm2_5,
       avg(pm2_5::FLOAT) FILTER (rush) AS rush_pm2_5, avg(vpm2_5::FLOAT) FILTER (rush) AS rush_vpm2_5
FROM kept JOIN (SELECT DISTINCT site_id, station_name FROM {{assign_stations}}) USING (site_id)
GROUP BY station_name
