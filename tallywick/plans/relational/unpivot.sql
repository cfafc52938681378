SELECT invoice_id, line_no, 'discount' AS rate_name, discount AS rate_value FROM invoice_lines
UNION ALL
SELECT invoice_id, line_no, 'tax_rate', tax_rate FROM invoice_lines
