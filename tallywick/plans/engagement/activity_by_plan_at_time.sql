WITH changes AS (
    SELECT * FROM account_updates
    WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT CAST(event_time AS DATE) AS event_date,
       CASE WHEN change_type = 'delete' THEN 'deleted'
            WHEN change_type IS NULL AND a.account_id IS NULL THEN 'unknown'
            ELSE 'active' END AS account_state,
       CASE WHEN change_type IS NULL THEN a.plan_code
            WHEN change_type <> 'delete' THEN c.plan_code END AS plan_code,
       count(*) AS event_count,
       count(DISTINCT e.account_id) AS account_count,
       coalesce(sum(amount), 0) AS amount
FROM (SELECT DISTINCT * FROM activity_log WHERE account_id IS NOT NULL AND event_time IS NOT NULL) e
ASOF LEFT JOIN changes c ON c.account_id = e.account_id AND e.event_time >= c.changed_at
LEFT JOIN accounts a ON a.account_id = e.account_id
GROUP BY ALL
