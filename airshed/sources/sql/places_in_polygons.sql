-- Every position that a station has or had, with each polygon that it is inside or on the border of.
WITH polygons AS MATERIALIZED {{boundary_polygons}},
rings AS (
    SELECT polygon_id, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons
), edges AS (
    SELECT polygon_id, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT polygon_id, ring_no, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings)
), places AS (
    SELECT latitude, longitude FROM stations UNION SELECT latitude, longitude FROM station_versions
), against_rings AS (
    SELECT latitude, longitude, polygon_id, ring_no,
           bool_or((x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
                   AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring,
           count(*) FILTER ((y1 > latitude) <> (y2 > latitude)
                            AND longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1 AS in_ring
    FROM places JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
)
SELECT latitude, longitude, file_name, edition, polygon_id,
       replace(regexp_replace(file_name, '\.geojson$', ''), '_', ' ') AS area_name,
       NOT bool_or(on_ring) AS inside
FROM against_rings JOIN polygons USING (polygon_id)
GROUP BY ALL
HAVING bool_or(on_ring) OR (bool_or(in_ring AND ring_no = 1) AND NOT bool_or(in_ring AND ring_no > 1))
