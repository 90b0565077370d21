-- The station list after each site's newest version has been applied.
WITH newest AS (
    SELECT * FROM station_versions
    WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY created_at DESC, version_id DESC) = 1
)
SELECT site_id, n.station_name, n.latitude, n.longitude,
       CASE WHEN s.site_id IS NULL THEN 'inserted'
            WHEN s.station_name IS DISTINCT FROM n.station_name OR s.latitude IS DISTINCT FROM n.latitude
                 OR s.longitude IS DISTINCT FROM n.longitude THEN 'updated'
            ELSE 'unchanged' END AS action
FROM newest AS n LEFT JOIN stations AS s USING (site_id)
UNION ALL
SELECT site_id, station_name, latitude, longitude, 'unchanged' FROM stations ANTI JOIN newest USING (site_id)
