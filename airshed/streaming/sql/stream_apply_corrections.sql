-- The stored rows that the feed has set.
SELECT reading_id, message_id, reading_id IN (SELECT reading_id FROM readings) AS was_stored,
       * EXCLUDE (reading_id, message_id, received_at)
FROM {{winning_messages}}
