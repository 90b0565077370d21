-- The messages of a site that arrived within two hours after their reading was taken.
SELECT * FROM {{messages}}
WHERE site_id IS NOT NULL AND received_at BETWEEN date_time AND date_time + INTERVAL 7200 SECOND
