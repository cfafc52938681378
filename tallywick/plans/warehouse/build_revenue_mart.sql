WITH rated AS (
    SELECT *,
           (SELECT usd_rate FROM fx_rates r
            WHERE r.currency = i.currency AND rate_date <= issued_on AND usd_rate IS NOT NULL
            ORDER BY rate_date DESC, rate_id DESC LIMIT 1) AS rate
    FROM invoices i
    WHERE status IS DISTINCT FROM 'void'
),
facts AS (
    SELECT CAST(date_trunc('month', issued_on) AS DATE) AS issue_month,
           country, category, invoice_id,
           round(CAST(unit_price AS DECIMAL(38,2)) * quantity * (1 - coalesce(discount, 0))
                 * rate, 2) AS value_usd
    FROM (SELECT DISTINCT * FROM invoice_lines)
    JOIN rated USING (invoice_id)
    LEFT JOIN accounts USING (account_id)
    LEFT JOIN products USING (product_id)
)
SELECT issue_month, country, category,
       count(*) AS line_count,
       count(*) - count(value_usd) AS unpriced_lines,
       count(DISTINCT invoice_id) AS invoice_count,
       coalesce(sum(value_usd), 0) AS revenue_usd
FROM facts
GROUP BY ALL
