SELECT product_key, product_number, product_name, category, subcategory,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
       coalesce(sum(sales_amount - quantity::BIGINT * cost), 0)::BIGINT AS gross_profit,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       total_sales / nullif(total_quantity, 0) AS avg_selling_price
FROM gold_dim_products LEFT JOIN gold_fact_sales USING (product_key)
GROUP BY 1, 2, 3, 4, 5
