-- The good lines of the exports, tagged with their file.
SELECT regexp_replace(file_name, '\.csv$', '') AS file_stem, * EXCLUDE (file_name, good)
FROM {{export_lines}}
WHERE good
