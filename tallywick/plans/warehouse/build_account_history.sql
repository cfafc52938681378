WITH timeline AS (
    SELECT account_id, changed_at, change_type <> 'delete' AS is_live, plan_code, seats
    FROM account_updates
    WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT account_id, NULL, true, plan_code, seats FROM accounts
),
effective AS (
    SELECT * FROM timeline
    WINDOW in_time AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
    QUALIFY is_live IS DISTINCT FROM lag(is_live) OVER in_time
         OR plan_code IS DISTINCT FROM lag(plan_code) OVER in_time
         OR seats IS DISTINCT FROM lag(seats) OVER in_time
)
SELECT account_id,
       CAST(count(*) FILTER (is_live) OVER versions AS INT) AS version_no,
       plan_code, seats,
       changed_at AS valid_from,
       lead(changed_at) OVER versions AS valid_to,
       valid_to IS NULL AS is_current
FROM effective
WINDOW versions AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
QUALIFY is_live
