SELECT event_id, account_id,
       coalesce(sum(amount) OVER (timeline ROWS UNBOUNDED PRECEDING), 0) AS running_spend,
       avg(amount) OVER (timeline ROWS 6 PRECEDING) AS moving_average
FROM (SELECT DISTINCT * FROM activity_log)
WHERE event_type = 'purchase' AND account_id IS NOT NULL AND event_time IS NOT NULL
WINDOW timeline AS (PARTITION BY account_id ORDER BY event_time, event_id)
