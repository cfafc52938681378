WITH events_once AS (
    SELECT DISTINCT * FROM activity_log WHERE member_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT p.event_id AS purchase_id, p.member_id, p.event_time AS purchased_at,
       count(c.event_id) AS click_count,
       count(DISTINCT c.product_id) AS product_count,
       min(c.event_time) AS first_click_at
FROM events_once p
LEFT JOIN (SELECT * FROM events_once WHERE event_type = 'click') c
       ON c.member_id = p.member_id
      AND c.event_time BETWEEN p.event_time - INTERVAL 6 HOUR AND p.event_time
WHERE p.event_type = 'purchase'
GROUP BY ALL
