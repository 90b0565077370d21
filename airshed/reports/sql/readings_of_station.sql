-- The readings of the sites of one name.
SELECT * EXCLUDE (station_name) FROM {{readings_with_station_names}} WHERE station_name = 'Orrowmere Gate'
