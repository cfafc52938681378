SELECT invoice_id, account_id, status, currency, total
FROM invoices i
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.invoice_id = i.invoice_id)
