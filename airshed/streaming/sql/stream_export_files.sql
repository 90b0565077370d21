-- What became of each export file's lines.
WITH lines AS (
    SELECT *, (good AND reading_id IS NOT NULL AND site_id IS NOT NULL
               AND date_time >= TIMESTAMP '2015-01-01') IS TRUE AS loaded
    FROM {{export_lines}}
)
SELECT file_name, count(good) AS data_lines, count(*) FILTER (NOT good) AS bad_lines,
       count(*) FILTER (good AND NOT loaded) AS dropped_lines, count(*) FILTER (loaded) AS loaded_lines,
       min(date_time) FILTER (loaded) AS first_time, max(date_time) FILTER (loaded) AS last_time
FROM export_files LEFT JOIN lines USING (file_name)
GROUP BY file_name
