SELECT payment_id, revision, invoice_id, status, amount, pay_method, paid_at
FROM payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
