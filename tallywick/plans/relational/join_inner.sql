SELECT event_id, account_id, product_id, amount, plan_code, country, category
FROM activity_log
JOIN accounts USING (account_id)
JOIN products USING (product_id)
