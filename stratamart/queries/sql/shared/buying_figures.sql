SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INTEGER AS recency_days,
       count(DISTINCT order_number) AS order_count, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
FROM named_lines
WHERE customer_id IS NOT NULL AND order_date < DATE '2025-01-01'
GROUP BY 1
