SELECT *,
       sum(day_sales) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_7_days,
       sum(day_sales) OVER (timeline RANGE INTERVAL 27 DAYS PRECEDING) / 28 AS avg_28_days
FROM (
    SELECT product_number, order_date, coalesce(sum(sales_amount), 0)::BIGINT AS day_sales
    FROM named_lines
    WHERE product_number IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL)
WINDOW timeline AS (PARTITION BY product_number ORDER BY order_date)
