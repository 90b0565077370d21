-- The versions that change a station, each valid until the next.
WITH changes AS (
    SELECT * FROM {{dated_station_versions}}
    QUALIFY (station_name, constituency_id, latitude, longitude) IS DISTINCT FROM
            lag((station_name, constituency_id, latitude, longitude)) OVER (PARTITION BY site_id ORDER BY created_at)
)
SELECT site_id, created_at AS valid_from, lead(created_at) OVER (PARTITION BY site_id ORDER BY created_at) AS valid_to,
       version_id, station_name, constituency_id, latitude, longitude
FROM changes
