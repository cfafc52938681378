SELECT time_bucket(INTERVAL 2 HOUR, event_time) - to_hours(hours_back) AS window_start,
       window_start + INTERVAL 6 HOUR AS window_end,
       count(*) AS row_count,
       count(*) FILTER (event_type = 'error') AS error_count,
       avg(duration_ms) AS mean_ms
FROM (SELECT *, unnest([0, 2, 4]) AS hours_back FROM activity_log WHERE event_time IS NOT NULL)
GROUP BY window_start
