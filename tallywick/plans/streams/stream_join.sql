SELECT DISTINCT c.event_id AS click_id, p.event_id AS purchase_id, member_id, product_id,
       c.event_time AS clicked_at, p.event_time AS purchased_at
FROM activity_log c
JOIN activity_log p USING (member_id, product_id)
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
  AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 6 HOUR
