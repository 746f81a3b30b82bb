SELECT year(order_date)::INTEGER AS order_year, count(DISTINCT order_number) AS order_count,
       count(DISTINCT customer_key) AS customer_count, count(DISTINCT product_key) AS product_count,
       count(DISTINCT customer_key) FILTER (order_date = first_date) AS new_customers,
       coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
       coalesce(sum(sales_amount - quantity::BIGINT * cost), 0)::BIGINT AS gross_profit,
       total_sales / nullif(order_count, 0) AS avg_order_value
FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_key) AS first_date FROM wide_fact)
WHERE order_date IS NOT NULL
GROUP BY 1
