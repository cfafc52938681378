WITH rented AS (SELECT account_id, product_id FROM subscriptions),
     bought AS (SELECT account_id, product_id FROM activity_log WHERE event_type = 'purchase')
SELECT 'all' AS set_mode, * FROM (SELECT * FROM rented UNION ALL SELECT * FROM bought)
UNION ALL
SELECT 'distinct', * FROM (SELECT * FROM rented UNION SELECT * FROM bought)
