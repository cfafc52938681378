WITH events_once AS (
    SELECT DISTINCT * FROM activity_log WHERE member_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT p.event_id AS purchase_id, p.member_id, p.event_time AS purchased_at,
       v.event_id AS view_id, v.event_time AS viewed_at, v.product_id AS viewed_product_id
FROM events_once p
LEFT JOIN (SELECT * FROM events_once WHERE event_type = 'view') v
       ON v.member_id = p.member_id
      AND v.event_time BETWEEN p.event_time - INTERVAL 24 HOUR AND p.event_time
WHERE p.event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_time DESC, v.event_id DESC) = 1
