WITH counts (rule_name, checked_rows, failed_rows) AS (
    SELECT 'event_repeated', count(*), count(*) - count(DISTINCT event_id) FROM activity_log
    UNION ALL
    SELECT 'event_time_missing', count(*), count(*) - count(event_time) FROM activity_log
    UNION ALL
    SELECT 'event_account_unknown', count(*),
           count(account_id) FILTER (account_id NOT IN (SELECT account_id FROM accounts))
    FROM activity_log
    UNION ALL
    SELECT 'line_key_repeated', count(*), count(*) - count(DISTINCT (invoice_id, line_no))
    FROM invoice_lines
    UNION ALL
    SELECT 'line_invoice_unknown', count(*),
           count(*) FILTER (invoice_id NOT IN (SELECT invoice_id FROM invoices))
    FROM invoice_lines
    UNION ALL
    SELECT 'invoice_without_lines', count(*),
           count(*) FILTER (invoice_id NOT IN (SELECT invoice_id FROM invoice_lines))
    FROM invoices
    UNION ALL
    SELECT 'invoice_due_before_issue', count(*), count(*) FILTER (due_on < issued_on) FROM invoices
    UNION ALL
    SELECT 'invoice_status_unknown', count(*),
           count(*) - count(*) FILTER (status IN ('paid', 'open', 'void', 'disputed'))
    FROM invoices
)
SELECT *, failed_rows <= 0.01 * checked_rows AS passed
FROM counts
