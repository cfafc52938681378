WITH wanted AS (
    SELECT * FROM invoices
    WHERE issued_on BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND status = 'paid'
),
regulars AS (SELECT account_id FROM wanted GROUP BY account_id HAVING count(*) >= 3)
SELECT country, currency,
       count(DISTINCT account_id) AS account_count,
       count(*) AS invoice_count,
       sum(total) AS billed
FROM wanted
JOIN regulars USING (account_id)
JOIN accounts USING (account_id)
GROUP BY country, currency
