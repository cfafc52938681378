SELECT DISTINCT invoice_id, line_no, product_id, quantity, unit_price, discount, tax_rate
FROM invoice_lines
