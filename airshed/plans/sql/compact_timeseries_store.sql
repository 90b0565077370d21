-- Every stored reading and every valid message, side by side.
SELECT reading_id, NULL::BIGINT AS message_id, * EXCLUDE (reading_id) FROM {{readings_without_nan}}
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM {{stream_ingest_readings}}
