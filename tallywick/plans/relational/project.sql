WITH priced AS (
    SELECT *, CAST(unit_price AS DECIMAL(38,2)) * quantity * (1 - coalesce(discount, 0)) AS net
    FROM invoice_lines
)
SELECT invoice_id, line_no, quantity AS units,
       CAST(net AS DECIMAL(38,4)) AS net_price,
       CAST(net * (1 + coalesce(tax_rate, 0)) AS DECIMAL(38,6)) AS gross_price
FROM priced
