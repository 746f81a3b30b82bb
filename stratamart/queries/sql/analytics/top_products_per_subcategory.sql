SELECT subcategory, order_year,
       (row_number() OVER (rivals ORDER BY total_sales DESC, product_key))::INTEGER AS sales_rank,
       product_key, product_number, total_sales, total_sales / nullif(sum(total_sales) OVER rivals, 0) AS sales_share
FROM (
    SELECT upper(trim(subcategory, ' ')) AS subcategory, year(order_date)::INTEGER AS order_year, product_key,
           product_number, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
    FROM wide_fact
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2, 3, 4)
WINDOW rivals AS (PARTITION BY subcategory, order_year)
QUALIFY sales_rank <= 5
