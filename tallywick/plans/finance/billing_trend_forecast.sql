WITH monthly AS (
    SELECT account_id, currency, year(issued_on) * 12 + month(issued_on) AS month_no,
           sum(total) AS y
    FROM invoices
    WHERE account_id IS NOT NULL AND currency IS NOT NULL AND total IS NOT NULL
      AND status IS DISTINCT FROM 'void'
    GROUP BY ALL
),
series AS (
    SELECT account_id, currency,
           min(month_no) AS first_month,
           unnest(generate_series(min(month_no), (SELECT max(month_no) FROM monthly))) AS month_no
    FROM monthly
    GROUP BY account_id, currency
)
SELECT account_id, currency,
       CAST(count(*) AS INT) AS month_count,
       regr_slope(coalesce(y, 0), month_no - first_month) AS slope,
       regr_intercept(coalesce(y, 0), month_no - first_month) AS intercept,
       intercept + slope * month_count AS forecast
FROM series
LEFT JOIN monthly USING (account_id, currency, month_no)
GROUP BY account_id, currency
HAVING count(*) >= 6
