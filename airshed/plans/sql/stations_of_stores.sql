-- The stations that each store holds. The relational one refuses repeated sites and overlong names.
WITH assigned AS {{assign_stations}}
SELECT 'timeseries' AS store, site_id, station_name FROM assigned
UNION ALL
SELECT 'relational', site_id, station_name FROM assigned
QUALIFY count(*) OVER (PARTITION BY site_id) = 1 AND (length(station_name) > 45) IS NOT TRUE
