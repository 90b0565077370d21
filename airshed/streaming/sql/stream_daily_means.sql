-- Daily means per site of the messages that came on time.
SELECT site_id, date_time::DATE AS day, count(*) AS message_count,
       avg(nox) FILTER (isfinite(nox)) AS avg_nox, avg(no2) FILTER (isfinite(no2)) AS avg_no2,
       avg("no") FILTER (isfinite("no")) AS avg_no, max(no2) FILTER (isfinite(no2)) AS max_no2
FROM {{on_time_messages}}
GROUP BY ALL
