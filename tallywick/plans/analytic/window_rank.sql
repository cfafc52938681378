SELECT invoice_id, currency, total,
       row_number() OVER (PARTITION BY currency ORDER BY total DESC NULLS LAST, invoice_id)
           AS row_no,
       rank() OVER by_total AS total_rank,
       dense_rank() OVER by_total AS dense_total_rank
FROM invoices
WINDOW by_total AS (PARTITION BY currency ORDER BY total DESC NULLS LAST)
