-- Every data line of the exports as a typed reading, and whether the line is good.
WITH fields AS MATERIALIZED {{export_fields}},
parsed AS (
SELECT file_name, line_no, width = header_width AS complete, heading, field,
       CASE WHEN regexp_full_match(field, '[+-]?\d+(\.0*)?')
            THEN try_cast(split_part(field, '.', 1) AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(field, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(field AS DOUBLE) END AS number,
       CASE WHEN regexp_full_match(field,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN try_cast(field[:19] AS TIMESTAMP) - to_minutes(CASE field[-6]
                WHEN '+' THEN field[-5:-4]::INT * 60 + field[-2:]::INT
                WHEN '-' THEN -(field[-5:-4]::INT * 60 + field[-2:]::INT)
                ELSE 0 END)
       END AS moment
FROM fields
LEFT JOIN (SELECT file_name, place, lower(field) AS heading, width AS header_width FROM fields WHERE line_no = 1)
    USING (file_name, place)
WHERE line_no > 1
)
SELECT file_name,
       bool_and(complete IS TRUE AND CASE
           WHEN field IS NULL THEN true
           WHEN heading IN ('objectid2', 'site_id') THEN whole IS NOT NULL
           WHEN heading = 'date_time' THEN moment IS NOT NULL
           WHEN heading IN ('nox', 'no2', 'no', 'pm10', 'o3', 'temperature', 'nvpm10', 'vpm10',
                            'nvpm2_5', 'vpm2_5', 'pm2_5', 'co', 'rh', 'pressure', 'so2')
               THEN number IS NOT NULL OR field = 'NaN'
           ELSE true END) AS good,
       max(whole) FILTER (heading = 'objectid2') AS reading_id,
       max(whole) FILTER (heading = 'site_id') AS site_id,
       max(moment) FILTER (heading = 'date_time') AS date_time,
       max(number) FILTER (heading = 'nox') AS nox,
       max(number) FILTER (heading = 'no2') AS no2,
       max(number) FILTER (heading = 'no') AS "no",
       max(number) FILTER (heading = 'pm10') AS pm10,
       max(number) FILTER (heading = 'o3') AS o3,
       max(number) FILTER (heading = 'temperature') AS temperature,
       max(number) FILTER (heading = 'nvpm10') AS nvpm10,
       max(number) FILTER (heading = 'vpm10') AS vpm10,
       max(number) FILTER (heading = 'nvpm2_5') AS nvpm2_5,
       max(number) FILTER (heading = 'vpm2_5') AS vpm2_5,
       max(number) FILTER (heading = 'pm2_5') AS pm2_5,
       max(number) FILTER (heading = 'co') AS co,
       max(number) FILTER (heading = 'rh') AS rh,
       max(number) FILTER (heading = 'pressure') AS pressure,
       max(number) FILTER (heading = 'so2') AS so2
FROM parsed
GROUP BY file_name, line_no
