-- How many rows each table of the relational store is offered, refuses and takes.
WITH candidates AS (
    SELECT 'readings' AS table_name, count(*) OVER (PARTITION BY reading_id) > 1 AS rejected
    FROM {{clean_and_crop_readings}}
    UNION ALL
    SELECT 'stations', count(*) OVER (PARTITION BY site_id) > 1 OR length(station_name) > 45
    FROM {{assign_stations}}
    UNION ALL
    SELECT 'constituencies', count(*) OVER (PARTITION BY constituency_id) > 1 OR length(constituency_name) > 45
    FROM constituencies
    UNION ALL
    SELECT 'measures', count(*) OVER (PARTITION BY measure) > 1
           OR length(measure) > 45 OR length(description) > 256 OR length(unit) > 45
    FROM measure_dictionary
)
SELECT name AS table_name,
       count(table_name) AS candidate_rows,
       count(table_name) FILTER (rejected) AS rejected_rows,
       count(table_name) FILTER (rejected IS NOT TRUE) AS loaded_rows
FROM (VALUES ('readings'), ('stations'), ('constituencies'), ('measures')) AS model(name)
LEFT JOIN candidates ON candidates.table_name = name
GROUP BY name
