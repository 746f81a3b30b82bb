SELECT order_number, count(*) AS line_count, min(customer_id) AS least_customer_id,
       max(customer_id) AS greatest_customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM named_lines
WHERE order_number IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT order_date) > 1
