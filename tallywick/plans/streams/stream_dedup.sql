SELECT DISTINCT event_id, account_id, member_id, event_time, received_at, event_type, amount
FROM activity_log
