-- One row per reading and finite value.
UNPIVOT {{finite_readings}}
ON COLUMNS(* EXCLUDE (reading_id, site_id, date_time)) INTO NAME measure VALUE value
