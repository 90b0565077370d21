-- Interpolated percentiles per site, year and measure.
SELECT site_id, year(date_time)::INT AS year, measure, count(*) AS value_count,
       quantile_cont(value::DOUBLE, 0.5) AS p50, quantile_cont(value::DOUBLE, 0.9) AS p90,
       quantile_cont(value::DOUBLE, 0.98) AS p98, quantile_cont(value::DOUBLE, 0.998) AS p99_8
FROM {{measured_values}}
WHERE date_time IS NOT NULL AND measure IN ('no2', 'pm10', 'pm2_5')
GROUP BY ALL
