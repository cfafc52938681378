SELECT account_id, country, balance,
       CAST(ntile(4) OVER (PARTITION BY country ORDER BY balance, account_id) AS INT) AS quartile,
       percent_rank() OVER by_balance AS relative_rank,
       cume_dist() OVER by_balance AS cumulative_share
FROM accounts
WHERE balance IS NOT NULL
WINDOW by_balance AS (PARTITION BY country ORDER BY balance)
