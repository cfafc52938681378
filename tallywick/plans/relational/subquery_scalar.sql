SELECT invoice_id, account_id, currency, total, avg(total) OVER peers AS average_total
FROM invoices
WHERE account_id IS NOT NULL AND currency IS NOT NULL AND total IS NOT NULL
WINDOW peers AS (PARTITION BY account_id, currency)
QUALIFY total * count(*) OVER peers > sum(total) OVER peers
