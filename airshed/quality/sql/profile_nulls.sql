-- How many of the raw rows with a site fill each column.
WITH cells AS (
    SELECT column_name, coalesce(NOT isnan(value), false) AS filled FROM {{raw_numbers}}
    UNION ALL
    SELECT 'date_time', date_time IS NOT NULL FROM raw_readings WHERE site_id IS NOT NULL
)
SELECT column_name, data_type, count(*) FILTER (filled) AS filled_count,
       count(*) FILTER (NOT filled) AS missing_count, filled_count = 0 AS is_empty
FROM {{raw_columns}} LEFT JOIN cells USING (column_name)
GROUP BY column_name, data_type
