-- The readings that have a time and a finite NO2 value.
SELECT reading_id, site_id, date_time, no2 FROM readings WHERE date_time IS NOT NULL AND isfinite(no2)
