SELECT order_date, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
FROM named_lines
WHERE order_date IS NOT NULL
GROUP BY 1
