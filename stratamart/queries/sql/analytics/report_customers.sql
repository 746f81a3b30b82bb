SELECT customer_key, customer_id, first_name, last_name, country,
       count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       (DATE '2025-01-01' - last_order_date)::INTEGER AS recency_days,
       total_sales / nullif(order_count, 0) AS avg_order_value
FROM gold_dim_customers LEFT JOIN gold_fact_sales USING (customer_key)
GROUP BY 1, 2, 3, 4, 5
