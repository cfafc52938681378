WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER timeline + INTERVAL 6 HOUR AS after_pause
    FROM activity_log
    WHERE member_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY member_id ORDER BY event_time)
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY member_id ORDER BY event_time) AS pauses
    FROM marked
)
SELECT member_id,
       min(event_time) AS session_start,
       max(event_time) + INTERVAL 6 HOUR AS session_end,
       count(*) AS row_count,
       coalesce(sum(amount), 0) AS amount
FROM numbered
GROUP BY member_id, pauses
