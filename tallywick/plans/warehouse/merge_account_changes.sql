WITH deciding AS (
    SELECT * FROM account_updates
    WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT account_id, account_name, country, segment, plan_code, seats, change_id AS last_change_id,
       CASE WHEN account_id IN (SELECT account_id FROM accounts) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM deciding
WHERE change_type <> 'delete'
UNION ALL
SELECT account_id, account_name, country, segment, plan_code, seats, NULL, 'kept'
FROM accounts
WHERE account_id NOT IN (SELECT account_id FROM deciding)
