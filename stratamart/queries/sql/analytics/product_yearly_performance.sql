SELECT *, avg(total_sales) OVER product AS avg_yearly_sales,
       CASE sign(total_sales::HUGEINT * count(*) OVER product - sum(total_sales) OVER product)
           WHEN 1 THEN 'above' WHEN -1 THEN 'below' ELSE 'equal' END AS versus_average,
       CASE WHEN lag(order_year) OVER years = order_year - 1 THEN total_sales - lag(total_sales) OVER years END
           AS year_change
FROM (
    SELECT product_number, year(order_date)::INTEGER AS order_year,
           coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
    FROM named_lines
    WHERE product_number IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL)
WINDOW product AS (PARTITION BY product_number), years AS (PARTITION BY product_number ORDER BY order_year)
