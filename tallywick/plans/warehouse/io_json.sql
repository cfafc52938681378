SELECT event_id, account_id, member_id, event_time, received_at, event_type, product_id, amount,
       duration_ms, url, props
FROM activity_log
