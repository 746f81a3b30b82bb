-- The distinct products of each order.
SELECT DISTINCT order_number, product_number AS product
FROM named_lines
WHERE order_number IS NOT NULL AND product_number IS NOT NULL
