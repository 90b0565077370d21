-- Each station with every constituency, of any edition, that it is inside or on the border of.
SELECT DISTINCT stations.*, edition, constituency_id, constituency_name, inside
FROM stations
JOIN {{places_in_polygons}} USING (latitude, longitude)
JOIN constituencies ON constituency_name = area_name
