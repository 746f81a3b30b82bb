SELECT grouping(order_year, country, category, product_line)::INTEGER AS rollup_mask,
       order_year, country, category, product_line, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
       count(DISTINCT customer_key) AS customer_count
FROM (SELECT * REPLACE (upper(trim(category, ' ')) AS category), year(order_date)::INTEGER AS order_year FROM wide_fact)
GROUP BY CUBE (order_year, country, category, product_line)
HAVING line_count > 0
