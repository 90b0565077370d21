-- Each station with every constituency whose first boundary strictly contains it.
SELECT site_id, station_name, constituency_id, latitude, longitude
FROM {{located_stations}}
WHERE inside AND edition = 2010
