-- Every numeric cell, filled or not, of the raw rows that have a site.
FROM (SELECT COLUMNS(* EXCLUDE (date_time))::DOUBLE FROM raw_readings WHERE site_id IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
