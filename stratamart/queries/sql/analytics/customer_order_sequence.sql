SELECT *, row_number() OVER timeline AS order_seq,
       (order_date - lag(order_date) OVER timeline)::INTEGER AS days_since_previous,
       (sum(order_sales) OVER timeline)::BIGINT AS running_sales
FROM (
    SELECT customer_id, order_number, min(order_date) AS order_date,
           coalesce(sum(sales_amount), 0)::BIGINT AS order_sales
    FROM named_lines
    WHERE customer_id IS NOT NULL AND order_number IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2)
WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_date, order_number)
