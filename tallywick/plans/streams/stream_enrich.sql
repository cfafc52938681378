SELECT event_id, event_time, amount, a.account_id IS NOT NULL AS account_known,
       country, plan_code, category
FROM activity_log e
LEFT JOIN accounts a ON a.account_id = e.account_id
LEFT JOIN products p ON p.product_id = e.product_id
WHERE event_type = 'purchase'
