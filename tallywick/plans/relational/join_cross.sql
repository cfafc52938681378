SELECT account_id, category,
       count(*) FILTER (list_price <= balance) AS affordable_count,
       max(list_price) FILTER (list_price <= balance) AS highest_price
FROM accounts, products
WHERE category IS NOT NULL
GROUP BY account_id, category
