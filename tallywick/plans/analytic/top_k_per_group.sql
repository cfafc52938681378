SELECT account_id, CAST(row_number() OVER slowest AS INT) AS place,
       event_id, event_type, duration_ms
FROM (SELECT DISTINCT * FROM activity_log WHERE account_id IS NOT NULL AND duration_ms IS NOT NULL)
WINDOW slowest AS (PARTITION BY account_id ORDER BY duration_ms DESC, event_id)
QUALIFY place <= 3
