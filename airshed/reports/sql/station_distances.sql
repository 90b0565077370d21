-- The haversine distance from each station to every other that can be within 10 km of it.
SELECT a.site_id, b.site_id AS neighbour_id,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
       ))) AS distance_km
FROM {{stations_on_globe}} AS a
JOIN {{stations_on_globe}} AS b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1 AND a.site_id <> b.site_id
