-- The Pearson correlation of every two measures over the readings that have both.
WITH names AS (
    SELECT unnest(['nox', 'no2', 'no', 'pm10', 'o3', 'temperature', 'nvpm10', 'vpm10',
                   'nvpm2_5', 'vpm2_5', 'pm2_5', 'co', 'rh', 'pressure', 'so2']) AS measure
), pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b FROM names AS a JOIN names AS b ON a.measure < b.measure
), measured AS {{measured_values}},
together AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.value::DOUBLE AS x, b.value::DOUBLE AS y
    FROM measured AS a JOIN measured AS b ON a.reading_id = b.reading_id AND a.measure < b.measure
)
SELECT measure_a, measure_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN together USING (measure_a, measure_b)
GROUP BY ALL
