WITH latest AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
),
balances AS (
    SELECT *,
           (SELECT coalesce(sum(amount), 0) FROM latest p
            WHERE p.invoice_id = i.invoice_id AND p.status = 'settled') AS paid
    FROM invoices i
    WHERE status IS DISTINCT FROM 'void'
)
SELECT invoice_id, account_id, currency, paid,
       total - paid AS outstanding,
       CAST(DATE '2025-12-31' - coalesce(due_on, issued_on) AS INT) AS days_overdue,
       CASE WHEN outstanding < 0 THEN 'credit'
            WHEN days_overdue <= 0 THEN 'not_due'
            WHEN days_overdue <= 30 THEN '1_30'
            WHEN days_overdue <= 90 THEN '31_90'
            ELSE 'over_90' END AS age_band
FROM balances
WHERE total <> paid
