-- The raw export with its time text read as UTC, null where it is unreadable.
SELECT *,
       CASE WHEN regexp_full_match(date_time,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN try_cast(date_time[:19] AS TIMESTAMP) - to_minutes(CASE date_time[-6]
                WHEN '+' THEN date_time[-5:-4]::INT * 60 + date_time[-2:]::INT
                WHEN '-' THEN -(date_time[-5:-4]::INT * 60 + date_time[-2:]::INT)
                ELSE 0 END)
       END AS utc_time
FROM raw_readings
