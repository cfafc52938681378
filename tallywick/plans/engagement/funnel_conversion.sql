WITH views AS (
    SELECT member_id, min(event_time) AS reached, min(event_time) + INTERVAL 168 HOUR AS deadline
    FROM activity_log
    WHERE event_type = 'view' AND event_time IS NOT NULL
    GROUP BY member_id
),
clicks AS (
    SELECT member_id, min(event_time) AS reached, deadline
    FROM views JOIN activity_log USING (member_id)
    WHERE event_type = 'click' AND event_time > views.reached AND event_time <= deadline
    GROUP BY ALL
),
carts AS (
    SELECT member_id, min(event_time) AS reached, deadline
    FROM clicks JOIN activity_log USING (member_id)
    WHERE event_type = 'cart' AND event_time > clicks.reached AND event_time <= deadline
    GROUP BY ALL
),
purchases AS (
    SELECT member_id, min(event_time) AS reached
    FROM carts JOIN activity_log USING (member_id)
    WHERE event_type = 'purchase' AND event_time > carts.reached AND event_time <= deadline
    GROUP BY ALL
)
SELECT channel,
       count(*) AS viewed,
       count(clicks.reached) AS clicked,
       count(carts.reached) AS carted,
       count(purchases.reached) AS purchased,
       purchased / viewed AS conversion
FROM members
JOIN views USING (member_id)
LEFT JOIN clicks USING (member_id)
LEFT JOIN carts USING (member_id)
LEFT JOIN purchases USING (member_id)
GROUP BY channel
