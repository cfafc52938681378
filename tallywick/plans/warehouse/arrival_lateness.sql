WITH delays AS (
    SELECT DISTINCT event_id, received_at,
           (epoch_us(received_at) - epoch_us(event_time)) // 1000000 AS delay
    FROM activity_log
    WHERE event_time IS NOT NULL
)
SELECT CAST(received_at AS DATE) AS received_date,
       count(*) AS event_count,
       count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 600) AS late_count,
       quantile_cont(delay, 0.5) AS median_seconds,
       quantile_cont(delay, 0.99) AS p99_seconds,
       CAST(max(delay) AS DOUBLE) AS max_seconds
FROM delays
GROUP BY received_date
