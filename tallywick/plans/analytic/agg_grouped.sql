SELECT account_id, event_type,
       count(*) AS row_count,
       count(duration_ms) AS timed_count,
       count(*) FILTER (duration_ms > 1000) AS slow_count,
       min(duration_ms) AS min_ms,
       max(duration_ms) AS max_ms,
       avg(duration_ms) AS mean_ms,
       sum(amount) AS amount
FROM activity_log
GROUP BY account_id, event_type
HAVING count(*) >= 5
