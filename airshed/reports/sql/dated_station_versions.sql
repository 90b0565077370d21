-- The station log with one version, the last entered, per site and creation time.
SELECT * FROM station_versions
WHERE created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, created_at ORDER BY version_id DESC) = 1
