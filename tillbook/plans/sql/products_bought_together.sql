-- uses: completed_lines
WITH items AS (
    SELECT invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS invoices
    FROM completed_lines WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY 1, 2
)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS pair_invoices,
    a.invoices AS invoices_a, b.invoices AS invoices_b,
    count(*) / a.invoices AS confidence_a_to_b, count(*) / b.invoices AS confidence_b_to_a,
    (SELECT count(DISTINCT invoice_no) FROM items) * count(*) / (a.invoices * b.invoices) AS lift
FROM items AS a JOIN items AS b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5
