-- Each station's lowest constituency under both editions of the boundaries.
WITH compared AS (
    SELECT site_id,
           min(constituency_id) FILTER (edition = 2010) AS old_constituency_id,
           min(constituency_id) FILTER (edition = 2024) AS new_constituency_id
    FROM stations LEFT JOIN {{home_constituencies}} USING (site_id)
    GROUP BY site_id
)
SELECT *, CASE WHEN old_constituency_id IS NULL THEN if(new_constituency_id IS NULL, 'none', 'gained')
               WHEN new_constituency_id IS NULL THEN 'lost'
               ELSE if(old_constituency_id = new_constituency_id, 'same', 'moved') END AS outcome
FROM compared
