-- The five standard reports from each store's readings and stations, one row per figure.
WITH stored AS (
    SELECT datetime AS date_time, * FROM {{load_timeseries}}
), named AS (
    SELECT store, station_name, site_id, reading_id, date_time, no2 AS raw_no2,
           if(isfinite(COLUMNS('^(nox|no2|no|v?pm2_5)$')), COLUMNS('^(nox|no2|no|v?pm2_5)$'), NULL)
    FROM stored JOIN (SELECT DISTINCT * FROM {{stations_of_stores}}) USING (site_id)
)
SELECT store, 'peak_nox_reading' AS report, station_name, reading_id, date_time, 'nox' AS figure, nox::DOUBLE AS value
FROM named WHERE nox = (SELECT max(nox) FROM stored WHERE isfinite(nox) AND year(date_time) = 2022)
UNION ALL
SELECT store, 'rush_hour_means', station_name, NULL, NULL,
       unnest(['mean_pm2_5', 'mean_vpm2_5']), unnest([avg(pm2_5), avg(vpm2_5)])
FROM named WHERE year(date_time) = 2022 AND hour(date_time) = 8 GROUP BY store, station_name
UNION ALL
SELECT store, 'station_means', station_name, NULL, NULL,
       unnest(['mean_pm2_5', 'mean_vpm2_5']), unnest([avg(pm2_5), avg(vpm2_5)])
FROM named GROUP BY store, station_name
UNION ALL
SELECT store, 'monthly_station_means', station_name, NULL, date_trunc('month', date_time),
       unnest(['avg_nox', 'avg_no2', 'avg_no']), unnest([avg(nox), avg(no2), avg("no")])
FROM named WHERE station_name = 'Orrowmere Gate' GROUP BY store, station_name, date_trunc('month', date_time)
UNION ALL
SELECT store, 'latest_no2_by_site', station_name, reading_id, date_time, 'no2', if(isnan(raw_no2), NULL, raw_no2)
FROM named QUALIFY row_number() OVER (PARTITION BY store, site_id ORDER BY date_time DESC, reading_id DESC) = 1
