-- The cleaned readings with their measures as 32-bit floats.
SELECT date_time AS datetime, site_id, reading_id, COLUMNS(* EXCLUDE (date_time, site_id, reading_id))::FLOAT
FROM {{clean_and_crop_readings}}
