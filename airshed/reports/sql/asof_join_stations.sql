-- Every reading with its station's last version from before it.
SELECT reading_id, r.site_id, date_time, no2, version_id, station_name, constituency_id, latitude, longitude
FROM {{readings_without_nan}} AS r
ASOF LEFT JOIN {{dated_station_versions}} AS v ON r.site_id = v.site_id AND r.date_time > v.created_at
