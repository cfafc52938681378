SELECT invoice_id, issued_on, nullif(status, '') AS status, currency, total
FROM invoices
WHERE status IS DISTINCT FROM 'open' OR total > 0
