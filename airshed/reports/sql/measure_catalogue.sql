-- Each measure that has a value, with its first dictionary entry and how widely it is measured.
WITH entries AS (
    SELECT * REPLACE (lower(measure) AS measure) FROM measure_dictionary AS entry
    QUALIFY entry.measure = min(entry.measure) OVER (PARTITION BY lower(entry.measure))
)
SELECT measure, description, unit, count(DISTINCT site_id) AS site_count, count(*) AS value_count
FROM {{measured_values}} LEFT JOIN entries USING (measure)
GROUP BY ALL
