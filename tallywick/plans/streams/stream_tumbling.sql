SELECT date_trunc('hour', event_time) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       event_type,
       count(*) AS row_count,
       coalesce(sum(amount), 0) AS amount
FROM activity_log
WHERE event_time IS NOT NULL
GROUP BY window_start, event_type
