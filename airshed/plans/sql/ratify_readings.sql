-- The corrected readings, one per site and time, without the values that fail a check.
WITH remaining AS (
    SELECT * EXCLUDE (action) FROM {{upsert_readings}}
    WHERE date_time IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY site_id, date_time)
), judged AS (
    WITH readings AS (SELECT * FROM remaining)
    SELECT reading_id, site_id, date_time,
           (no2 > nox OR pm2_5 > pm10 OR no2 < 0 OR rh NOT BETWEEN 0 AND 100) IS TRUE AS is_impossible,
           EXISTS (SELECT 1 FROM {{stuck_sensor_runs}} AS run
                   WHERE run.site_id = own.site_id AND own.date_time BETWEEN run_start AND run_end) AS is_stuck,
           reading_id IN (SELECT reading_id FROM {{flag_no2_spikes}}) AS is_spike,
           * EXCLUDE (reading_id, site_id, date_time)
    FROM {{finite_readings}} AS own
)
SELECT * REPLACE (
    if(no2 > nox, NULL, nox) AS nox,
    if(no2 > nox OR no2 < 0 OR is_stuck OR is_spike, NULL, no2) AS no2,
    if(pm2_5 > pm10, NULL, pm10) AS pm10,
    if(pm2_5 > pm10, NULL, pm2_5) AS pm2_5,
    if(rh BETWEEN 0 AND 100, rh, NULL) AS rh
) FROM judged
