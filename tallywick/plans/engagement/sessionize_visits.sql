WITH marked AS (
    SELECT *,
           row_number() OVER timeline AS place,
           event_time > lag(event_time) OVER timeline + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM activity_log)
    WHERE member_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY member_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *,
           1 + count(*) FILTER (after_pause) OVER (PARTITION BY member_id ORDER BY place) AS visit
    FROM marked
)
SELECT member_id, CAST(visit AS INT) AS visit_no,
       min(event_time) AS started_at,
       max(event_time) AS ended_at,
       first(url ORDER BY place) AS entry_url,
       last(url ORDER BY place) AS exit_url,
       count(*) AS event_count,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS spend
FROM numbered
GROUP BY ALL
