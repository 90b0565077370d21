-- One row per polygon of every boundary file, as a list of rings of positions.
WITH documents AS (
    SELECT file_name, edition, CASE WHEN json_valid(geojson) THEN geojson::JSON END AS document
    FROM boundary_files
), geometries AS (
    SELECT file_name, edition, unnest(CASE document ->> 'type'
        WHEN 'FeatureCollection' THEN json_extract(document, '$.features[*].geometry')
        WHEN 'Feature' THEN [json_extract(document, '$.geometry')]
        ELSE [document] END) AS geometry
    FROM documents
), members AS (
    SELECT file_name, edition, CASE geometry ->> 'type'
        WHEN 'Polygon' THEN [try_cast(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polygons
    FROM geometries
), polygons AS (
    SELECT file_name, edition, unnest(polygons) AS rings
    FROM members
    WHERE NOT regexp_matches(polygons::VARCHAR, 'NULL|\[[^,\[\]]*\]')
)
SELECT *, row_number() OVER (ORDER BY file_name, edition, rings) AS polygon_id FROM polygons
