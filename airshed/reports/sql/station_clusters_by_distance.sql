-- Every station with the lowest id and the number of the stations that steps of up to 2 km reach.
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {{station_distances}} WHERE distance_km <= 2),
reachable(origin, site_id) AS (
    SELECT site_id, site_id FROM {{stations_on_globe}}
    UNION
    SELECT origin, neighbour_id FROM reachable JOIN links USING (site_id)
)
SELECT origin AS site_id, min(reachable.site_id) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY origin
