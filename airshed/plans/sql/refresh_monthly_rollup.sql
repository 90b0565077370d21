-- A monthly summary made afresh from the merged readings, marking the months that the feed touched.
WITH winners AS {{winning_messages}},
touched AS (
    SELECT site_id, date_trunc('month', date_time)::DATE AS month_start, true AS refreshed FROM winners
    UNION
    SELECT site_id, date_trunc('month', date_time)::DATE, true FROM readings SEMI JOIN winners USING (reading_id)
), months AS (
    SELECT site_id, date_trunc('month', date_time)::DATE AS month_start, count(*) AS reading_count,
           avg(nox) FILTER (isfinite(nox)) AS avg_nox, avg(no2) FILTER (isfinite(no2)) AS avg_no2,
           avg("no") FILTER (isfinite("no")) AS avg_no, max(nox) FILTER (isfinite(nox)) AS max_nox
    FROM {{upsert_readings}}
    WHERE date_time IS NOT NULL
    GROUP BY ALL
)
SELECT months.*, coalesce(refreshed, false) AS refreshed
FROM months LEFT JOIN touched USING (site_id, month_start)
