SELECT CAST(grouping(issue_year, status) AS INT) AS rollup_level, currency, issue_year, status,
       count(*) AS invoice_count,
       sum(total) AS billed
FROM (SELECT *, CAST(year(issued_on) AS INT) AS issue_year FROM invoices)
GROUP BY currency, CUBE (issue_year, status)
