WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS basket_count
    FROM (
        SELECT DISTINCT invoice_id, product_id FROM invoice_lines
        WHERE product_id IS NOT NULL AND quantity > 0
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) AS both_count,
       a.basket_count AS a_count,
       b.basket_count AS b_count,
       both_count / a_count AS confidence,
       both_count * (SELECT count(DISTINCT invoice_id) FROM baskets) / (a_count * b_count) AS lift
FROM baskets a
JOIN baskets b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a_count, b_count
HAVING both_count >= 3
