-- 2022 mean NO2 at the centres of 0.01 degree cells, from stations within 3 km by inverse squared distance.
WITH levels AS (
    SELECT latitude, longitude, avg(no2) AS level, least(ceil(6 / cos(radians(latitude))), 18000)::INT AS span
    FROM {{no2_readings}} JOIN {{stations_on_globe}} USING (site_id)
    WHERE year(date_time) = 2022
    GROUP BY site_id, latitude, longitude
), cell_rows AS (
    SELECT *, (floor(latitude * 100) + unnest(range(-4, 5)))::INT AS cell_y FROM levels
), cells AS (
    SELECT *, ((floor(longitude * 100) + unnest(range(-span, span)) + 54000) % 36000 - 18000)::INT AS cell_x
    FROM cell_rows
    WHERE cell_y BETWEEN -9000 AND 8999
), distances AS (
    SELECT *, 2 * 6371 * asin(sqrt(
               sin(radians((cell_y + 0.5) / 100 - latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians((cell_y + 0.5) / 100))
                 * sin(radians((cell_x + 0.5) / 100 - longitude) / 2) ** 2)) AS km
    FROM cells
)
SELECT cell_x, cell_y, count(*) AS station_count,
       sum(level / greatest(km, 0.1) ** 2) / sum(1 / greatest(km, 0.1) ** 2) AS no2_estimate
FROM distances
WHERE km <= 3
GROUP BY ALL
