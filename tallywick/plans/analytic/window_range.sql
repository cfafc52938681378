SELECT invoice_id, account_id, currency, issued_on,
       count(*) OVER recent AS invoices_30d,
       sum(total) OVER recent AS billed_30d
FROM invoices
WHERE account_id IS NOT NULL
WINDOW recent AS (
    PARTITION BY account_id, currency ORDER BY issued_on
    RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW
)
