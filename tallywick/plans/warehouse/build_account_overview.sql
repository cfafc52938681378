SELECT a.account_id, m.*, e.*, s.*, i.*, t.*
FROM accounts a,
LATERAL (SELECT count(*) AS member_count FROM members WHERE account_id = a.account_id) m,
LATERAL (
    SELECT count(*) AS event_count,
           count(DISTINCT CAST(event_time AS DATE)) AS active_days,
           max(event_time) AS last_event_at,
           coalesce(sum(amount) FILTER (event_type = 'purchase'), 0) AS spend
    FROM (SELECT DISTINCT * FROM activity_log)
    WHERE account_id = a.account_id
) e,
LATERAL (
    SELECT coalesce(sum(monthly_fee), 0) AS monthly_fees
    FROM subscriptions
    WHERE account_id = a.account_id AND monthly_fee >= 0 AND starts_on <= DATE '2025-12-31'
      AND (ends_on IS NULL OR ends_on > DATE '2025-12-31')
) s,
LATERAL (
    SELECT count(*) AS invoice_count, max(issued_on) AS last_invoice_on
    FROM invoices
    WHERE account_id = a.account_id AND status IS DISTINCT FROM 'void'
) i,
LATERAL (
    SELECT count(*) AS ticket_count, count(*) FILTER (closed_at IS NULL) AS open_tickets
    FROM tickets
    WHERE account_id = a.account_id
) t
