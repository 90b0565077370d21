-- The raw export's columns with their types.
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type FROM (DESCRIBE raw_readings)
