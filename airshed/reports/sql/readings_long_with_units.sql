-- One row per finite value, with the unit of the first dictionary entry for its measure.
WITH units AS (
    SELECT lower(measure) AS measure, first(unit ORDER BY measure) AS unit FROM measure_dictionary GROUP BY 1
)
SELECT reading_id, measure, site_id, date_time, value, unit
FROM {{measured_values}} LEFT JOIN units USING (measure)
