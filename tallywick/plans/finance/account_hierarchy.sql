WITH RECURSIVE rooted (account_id, seats, path) AS (
    SELECT account_id, seats, [account_id] FROM accounts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT a.account_id, a.seats, list_append(path, a.account_id)
    FROM accounts a JOIN rooted r ON a.parent_id = r.account_id
),
subtrees AS (
    SELECT account_id,
           count(*) AS subtree_accounts,
           CAST(coalesce(sum(seats), 0) AS BIGINT) AS subtree_seats
    FROM (SELECT unnest(path) AS account_id, seats FROM rooted)
    GROUP BY account_id
)
SELECT account_id, path[1] AS root_id, CAST(len(path) - 1 AS INT) AS depth,
       subtree_accounts, subtree_seats, path IS NULL AS looped
FROM accounts
LEFT JOIN rooted USING (account_id)
LEFT JOIN subtrees USING (account_id)
