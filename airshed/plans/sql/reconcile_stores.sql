-- Both stores are loaded from the same sources, so they differ only by what the relational one refuses.
WITH keys AS (
    SELECT 'readings' AS table_name, (count(*) = 1)::INT AS relational, count(*) AS timeseries
    FROM {{clean_and_crop_readings}} GROUP BY reading_id
    UNION ALL
    SELECT 'stations', count(*) FILTER (store = 'relational'), count(*) FILTER (store = 'timeseries')
    FROM {{stations_of_stores}} GROUP BY site_id
    UNION ALL
    SELECT 'constituencies', (count(*) = 1 AND (max(length(constituency_name)) > 45) IS NOT TRUE)::INT, count(*)
    FROM constituencies GROUP BY constituency_id
    UNION ALL
    SELECT 'measures', (count(*) = 1 AND bool_or(
        length(measure) > 45 OR length(description) > 256 OR length(unit) > 45) IS NOT TRUE)::INT, count(*)
    FROM measure_dictionary GROUP BY measure
)
SELECT name AS table_name, outcome, count(table_name) AS key_count,
       coalesce(sum(relational), 0)::BIGINT AS relational_rows, coalesce(sum(timeseries), 0)::BIGINT AS timeseries_rows
FROM (
    SELECT name, unnest(['only_relational', 'only_timeseries', 'repeated', 'different', 'equal']) AS outcome
    FROM (VALUES ('readings'), ('stations'), ('constituencies'), ('measures')) AS model(name)
)
LEFT JOIN keys ON table_name = name AND outcome = if(relational = 0, 'only_timeseries', 'equal')
GROUP BY name, outcome
