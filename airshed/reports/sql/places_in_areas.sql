-- Each station position once with every boundary file that strictly contains it.
SELECT DISTINCT latitude, longitude, file_name, edition FROM {{places_in_polygons}} WHERE inside
