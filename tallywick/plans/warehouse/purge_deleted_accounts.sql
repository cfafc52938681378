WITH gone AS (
    SELECT account_id
    FROM account_updates
    WHERE change_type IN ('insert', 'update', 'delete')
    GROUP BY account_id
    HAVING arg_max(change_type, (changed_at, change_id)) = 'delete'
),
gone_members AS (SELECT member_id FROM members SEMI JOIN gone USING (account_id)),
gone_invoices AS (SELECT invoice_id FROM invoices SEMI JOIN gone USING (account_id)),
links AS (
    SELECT 'accounts' AS table_name, account_id AS id, account_id, parent_id FROM accounts
    UNION ALL BY NAME SELECT 'members' AS table_name, member_id AS id, account_id FROM members
    UNION ALL BY NAME
    SELECT 'subscriptions' AS table_name, subscription_id AS id, account_id FROM subscriptions
    UNION ALL BY NAME SELECT 'invoices' AS table_name, invoice_id AS id, account_id FROM invoices
    UNION ALL BY NAME
    SELECT 'activity_log' AS table_name, event_id AS id, account_id, member_id FROM activity_log
    UNION ALL BY NAME
    SELECT 'tickets' AS table_name, ticket_id AS id, account_id, member_id FROM tickets
    UNION ALL BY NAME
    SELECT 'invoice_lines' AS table_name, invoice_id AS id, invoice_id FROM invoice_lines
    UNION ALL BY NAME SELECT 'payments' AS table_name, payment_id AS id, invoice_id FROM payments
),
judged AS (
    SELECT *,
           coalesce(account_id IN (FROM gone) OR member_id IN (FROM gone_members)
                    OR invoice_id IN (FROM gone_invoices), false) AS removed,
           parent_id IN (FROM gone) AS lost_parent
    FROM links
)
SELECT table_name,
       count(*) FILTER (removed) AS removed_rows,
       count(*) FILTER (NOT removed) AS kept_rows,
       count(*) FILTER (NOT removed AND lost_parent) AS unlinked_rows,
       CAST(coalesce(sum(id) FILTER (NOT removed), 0) AS DECIMAL(38,0)) AS kept_id_sum
FROM unnest(['accounts', 'members', 'subscriptions', 'invoices', 'activity_log', 'tickets',
             'invoice_lines', 'payments']) AS purged(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
