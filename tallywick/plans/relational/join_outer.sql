SELECT account_id, currency,
       nullif(count(*) FILTER (year(issued_on) = 2024), 0) AS invoices_2024,
       nullif(count(*) FILTER (year(issued_on) = 2025), 0) AS invoices_2025,
       sum(total) FILTER (year(issued_on) = 2024) AS billed_2024,
       sum(total) FILTER (year(issued_on) = 2025) AS billed_2025,
       CASE WHEN invoices_2025 IS NULL THEN 'only_2024'
            WHEN invoices_2024 IS NULL THEN 'only_2025'
            ELSE 'both' END AS presence
FROM invoices
WHERE year(issued_on) IN (2024, 2025)
GROUP BY account_id, currency
