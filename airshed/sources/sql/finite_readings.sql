-- The readings with every measure that is not a finite number as null.
SELECT reading_id, site_id, date_time,
       if(isfinite(nox), nox, NULL) AS nox,
       if(isfinite(no2), no2, NULL) AS no2,
       if(isfinite("no"), "no", NULL) AS "no",
       if(isfinite(pm10), pm10, NULL) AS pm10,
       if(isfinite(o3), o3, NULL) AS o3,
       if(isfinite(temperature), temperature, NULL) AS temperature,
       if(isfinite(nvpm10), nvpm10, NULL) AS nvpm10,
       if(isfinite(vpm10), vpm10, NULL) AS vpm10,
       if(isfinite(nvpm2_5), nvpm2_5, NULL) AS nvpm2_5,
       if(isfinite(vpm2_5), vpm2_5, NULL) AS vpm2_5,
       if(isfinite(pm2_5), pm2_5, NULL) AS pm2_5,
       if(isfinite(co), co, NULL) AS co,
       if(isfinite(rh), rh, NULL) AS rh,
       if(isfinite(pressure), pressure, NULL) AS pressure,
       if(isfinite(so2), so2, NULL) AS so2
FROM readings
