-- The readings of listed stations, with the station's name.
SELECT site_id, readings.* EXCLUDE (site_id), station_name FROM readings JOIN stations USING (site_id)
