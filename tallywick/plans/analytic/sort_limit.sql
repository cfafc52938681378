SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, event_id) AS INT) AS sort_position,
       event_id, account_id, amount
FROM (SELECT DISTINCT * FROM activity_log WHERE event_type = 'purchase')
ORDER BY sort_position
LIMIT 10 OFFSET 10
