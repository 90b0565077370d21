-- The readings after each winning message has replaced or added its row.
WITH winners AS {{winning_messages}}
SELECT reading_id, 'kept' AS action, * EXCLUDE (reading_id)
FROM {{readings_without_nan}} ANTI JOIN winners USING (reading_id)
UNION ALL
SELECT reading_id, if(reading_id IN (SELECT reading_id FROM readings), 'updated', 'inserted'),
       * EXCLUDE (reading_id, message_id, received_at)
FROM winners
