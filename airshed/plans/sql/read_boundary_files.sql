-- What each boundary file holds.
SELECT file_name, edition, replace(regexp_replace(file_name, '\.geojson$', ''), '_', ' ') AS area_name,
       count(rings) AS polygon_count,
       coalesce(sum(len(rings) - 1), 0)::BIGINT AS hole_count,
       coalesce(sum(len(flatten(rings))), 0)::BIGINT AS point_count,
       min(list_min([corner[1] FOR corner IN flatten(rings)])) AS min_longitude,
       max(list_max([corner[1] FOR corner IN flatten(rings)])) AS max_longitude,
       min(list_min([corner[2] FOR corner IN flatten(rings)])) AS min_latitude,
       max(list_max([corner[2] FOR corner IN flatten(rings)])) AS max_latitude
FROM boundary_files LEFT JOIN {{boundary_polygons}} USING (file_name, edition)
GROUP BY file_name, edition
