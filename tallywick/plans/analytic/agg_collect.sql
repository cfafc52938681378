SELECT account_id,
       count(*) AS name_count,
       string_agg(product_name, ' | ' ORDER BY product_name) AS product_names
FROM (SELECT DISTINCT account_id, product_name FROM subscriptions JOIN products USING (product_id))
GROUP BY account_id
