-- The last message with both ids for each reading.
SELECT * FROM {{messages}}
WHERE reading_id IS NOT NULL AND site_id IS NOT NULL
QUALIFY message_id = max(message_id) OVER (PARTITION BY reading_id)
