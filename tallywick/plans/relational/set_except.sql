WITH earlier AS (SELECT account_id, currency FROM invoices WHERE year(issued_on) = 2024),
     later AS (SELECT account_id, currency FROM invoices WHERE year(issued_on) = 2025)
SELECT 'all' AS set_mode, * FROM (SELECT * FROM earlier EXCEPT ALL SELECT * FROM later)
UNION ALL
SELECT 'distinct', * FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
