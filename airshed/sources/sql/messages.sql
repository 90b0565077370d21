-- Each message of the feed once, with NaN as null.
SELECT DISTINCT * FROM {{deliveries_without_nan}}
