WITH spans AS (
    SELECT order_date, shipping_date, count(*) AS n, sum(sales_amount) AS amount
    FROM named_lines
    WHERE order_date <= coalesce(shipping_date, order_date)
    GROUP BY ALL)
SELECT backlog_date,
       coalesce(sum(n) FILTER (order_date = backlog_date), 0)::BIGINT AS lines_ordered,
       coalesce(sum(n) FILTER (shipping_date = backlog_date), 0)::BIGINT AS lines_shipped,
       coalesce(sum(n) FILTER (shipping_date IS DISTINCT FROM backlog_date), 0)::BIGINT AS open_lines,
       coalesce(sum(amount) FILTER (shipping_date IS DISTINCT FROM backlog_date), 0)::BIGINT AS open_amount
FROM (SELECT order_date AS backlog_date FROM spans UNION SELECT shipping_date FROM spans)
JOIN spans ON backlog_date BETWEEN order_date AND coalesce(shipping_date, DATE '9999-12-31')
GROUP BY 1
