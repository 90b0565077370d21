-- The lowest constituency that contains each station, per edition.
SELECT site_id, edition, min(constituency_id) AS constituency_id
FROM {{located_stations}}
WHERE inside
GROUP BY ALL
