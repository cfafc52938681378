SELECT invoice_id, account_id, currency, total,
       count(line_no) AS line_count,
       CAST(round(sum(CAST(unit_price AS DECIMAL(38,2)) * quantity
                      * (1 - coalesce(discount, 0)) * (1 + coalesce(tax_rate, 0))), 2)
            AS DECIMAL(38,2)) AS lines_total,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN total IS NULL THEN 'no_total'
            WHEN bool_or(quantity IS NULL OR unit_price IS NULL) THEN 'unpriced_lines'
            WHEN total > lines_total + 0.01 * line_count THEN 'overbilled'
            WHEN total < lines_total - 0.01 * line_count THEN 'underbilled' END AS finding
FROM invoices
LEFT JOIN (SELECT DISTINCT * FROM invoice_lines) USING (invoice_id)
WHERE status IS DISTINCT FROM 'void'
GROUP BY invoice_id, account_id, currency, total
HAVING finding IS NOT NULL
