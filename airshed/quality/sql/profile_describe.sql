-- Count, mean, deviation, extremes and quartiles of each numeric raw column's finite values.
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM {{raw_columns}} LEFT JOIN (SELECT * FROM {{raw_numbers}} WHERE isfinite(value)) USING (column_name)
WHERE data_type <> 'string'
GROUP BY column_name
