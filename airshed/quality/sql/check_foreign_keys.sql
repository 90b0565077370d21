-- Ids that refer to no station or constituency, with the rows that hold them.
WITH children AS (
    SELECT 'readings' AS child_table, site_id FROM readings
    UNION ALL SELECT 'raw_readings', site_id FROM raw_readings
    UNION ALL SELECT 'reading_feed', site_id FROM reading_feed
    UNION ALL SELECT 'station_versions', site_id FROM station_versions
)
SELECT child_table, 'site_id' AS child_column, site_id AS missing_id, count(*) AS orphan_rows
FROM children ANTI JOIN stations USING (site_id)
WHERE site_id IS NOT NULL
GROUP BY child_table, site_id
UNION ALL
SELECT 'station_versions', 'constituency_id', constituency_id, count(*)
FROM station_versions ANTI JOIN constituencies USING (constituency_id)
WHERE constituency_id IS NOT NULL
GROUP BY constituency_id
