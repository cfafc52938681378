WITH lines AS (
    SELECT product_id, currency, quantity, unit_price,
           sum(quantity) OVER (PARTITION BY product_id, currency ORDER BY unit_price) AS up_to_here,
           sum(quantity) OVER (PARTITION BY product_id, currency) AS in_all
    FROM invoice_lines
    JOIN invoices USING (invoice_id)
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0
)
SELECT product_id, currency,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * CAST(unit_price AS DECIMAL(38,2))) AS DOUBLE) / units AS weighted_mean,
       min(unit_price) FILTER (2 * up_to_here >= in_all) AS weighted_median
FROM lines
GROUP BY product_id, currency
