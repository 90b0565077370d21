-- Each message with its station's last version from before the reading was taken.
SELECT message_id, m.site_id, date_time, no2, version_id, station_name, constituency_id
FROM {{messages}} AS m
ASOF LEFT JOIN {{dated_station_versions}} AS v ON m.site_id = v.site_id AND m.date_time > v.created_at
WHERE m.site_id IS NOT NULL AND date_time IS NOT NULL
