-- Every reading of a listed station, of any year, that equals the highest NOx value of 2022.
SELECT date_time, station_name, nox
FROM readings JOIN stations USING (site_id)
WHERE nox = (SELECT max(nox) FROM {{finite_readings}} WHERE year(date_time) = 2022)
