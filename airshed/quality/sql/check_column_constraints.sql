-- How many source rows break each required-column and text-length rule.
SELECT * FROM (
    SELECT 'raw_readings', 'site_id', 'not_null', count(*), count(*) FILTER (site_id IS NULL)
    FROM raw_readings
    UNION ALL
    SELECT 'reading_feed', 'reading_id', 'not_null', count(*), count(*) FILTER (reading_id IS NULL)
    FROM reading_feed
    UNION ALL
    SELECT 'reading_feed', 'site_id', 'not_null', count(*), count(*) FILTER (site_id IS NULL)
    FROM reading_feed
    UNION ALL
    SELECT 'station_versions', 'constituency_id', 'not_null', count(*), count(*) FILTER (constituency_id IS NULL)
    FROM station_versions
    UNION ALL
    SELECT 'stations', 'station_name', 'max_length', count(*), count(*) FILTER (length(station_name) > 45)
    FROM stations
    UNION ALL
    SELECT 'constituencies', 'constituency_name', 'max_length', count(*),
           count(*) FILTER (length(constituency_name) > 45)
    FROM constituencies
    UNION ALL
    SELECT 'measure_dictionary', 'measure', 'max_length', count(*), count(*) FILTER (length(measure) > 45)
    FROM measure_dictionary
    UNION ALL
    SELECT 'measure_dictionary', 'unit', 'max_length', count(*), count(*) FILTER (length(unit) > 45)
    FROM measure_dictionary
    UNION ALL
    SELECT 'measure_dictionary', 'description', 'max_length', count(*), count(*) FILTER (length(description) > 256)
    FROM measure_dictionary
) AS rules(table_name, column_name, rule, checked_rows, bad_rows)
