-- Each station's three nearest others within 10 km.
SELECT site_id,
       (row_number() OVER (PARTITION BY site_id ORDER BY round(distance_km * 1000), neighbour_id))::INT AS place,
       neighbour_id, distance_km
FROM {{station_distances}}
WHERE distance_km <= 10
QUALIFY place <= 3
