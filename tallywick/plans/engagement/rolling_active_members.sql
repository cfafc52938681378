WITH active AS (
    SELECT DISTINCT member_id, CAST(event_time AS DATE) AS active_on
    FROM activity_log
    WHERE member_id IS NOT NULL AND event_time IS NOT NULL
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY)) AS DATE)
               AS activity_date
    FROM active
)
SELECT activity_date,
       count(DISTINCT member_id) FILTER (active_on = activity_date) AS active_1d,
       count(DISTINCT member_id) FILTER (active_on >= activity_date - 6) AS active_7d,
       count(DISTINCT member_id) AS active_28d,
       active_1d / nullif(active_28d, 0) AS stickiness
FROM calendar
LEFT JOIN active ON active_on BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
