-- The raw rows with a site and a readable time within the study period.
SELECT objectid2 AS reading_id, site_id, utc_time AS date_time,
       if(isnan(nox), NULL, nox) AS nox,
       if(isnan(no2), NULL, no2) AS no2,
       if(isnan("no"), NULL, "no") AS "no",
       if(isnan(pm10), NULL, pm10) AS pm10,
       if(isnan(o3), NULL, o3) AS o3,
       if(isnan(temperature), NULL, temperature) AS temperature,
       if(isnan(nvpm10), NULL, nvpm10) AS nvpm10,
       if(isnan(vpm10), NULL, vpm10) AS vpm10,
       if(isnan(nvpm2_5), NULL, nvpm2_5) AS nvpm2_5,
       if(isnan(vpm2_5), NULL, vpm2_5) AS vpm2_5,
       if(isnan(pm2_5), NULL, pm2_5) AS pm2_5,
       if(isnan(co), NULL, co) AS co,
       if(isnan(rh), NULL, rh) AS rh,
       if(isnan(pressure), NULL, pressure) AS pressure,
       if(isnan(so2), NULL, so2) AS so2
FROM {{timed_raw_readings}}
WHERE site_id IS NOT NULL AND utc_time BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2023-10-22'
