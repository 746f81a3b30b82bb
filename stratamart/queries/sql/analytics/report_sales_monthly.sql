WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_id) AS customer_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
    FROM named_lines
    WHERE order_date IS NOT NULL
    GROUP BY 1)
SELECT m.*,
       (sum(m.total_sales) OVER (PARTITION BY year(m.order_month) ORDER BY m.order_month))::BIGINT
           AS year_to_date_sales,
       m.total_sales - last_month.total_sales AS month_change,
       m.total_sales / nullif(last_year.total_sales, 0) AS year_ratio
FROM months AS m
LEFT JOIN months AS last_month ON last_month.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year ON last_year.order_month = m.order_month - INTERVAL 1 YEAR
