SELECT member_id, account_id, channel
FROM members m
WHERE EXISTS (
    SELECT 1 FROM activity_log e WHERE e.member_id = m.member_id AND e.event_type = 'purchase'
)
