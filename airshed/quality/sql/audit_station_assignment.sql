-- What the assignment does with each station, and how many readings the station has.
WITH located AS (
    SELECT site_id, count(*) FILTER (inside) AS containing, bool_or(NOT inside) AS on_border
    FROM {{located_stations}}
    WHERE edition = 2010
    GROUP BY site_id
)
SELECT site_id,
       CASE WHEN (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE THEN 'no_coordinates'
            WHEN containing > 1 THEN 'several'
            WHEN containing = 1 THEN 'assigned'
            WHEN on_border THEN 'on_border'
            ELSE 'outside' END AS status,
       coalesce(containing, 0) AS constituency_count,
       (SELECT count(*) FROM readings WHERE readings.site_id = stations.site_id) AS reading_count
FROM stations LEFT JOIN located USING (site_id)
