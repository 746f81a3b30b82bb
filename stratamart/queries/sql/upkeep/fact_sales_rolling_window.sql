SELECT date_trunc('month', order_date)::DATE AS order_month,
       if(order_date < DATE '2022-01-01', 'archive', 'live') AS store_name, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
FROM gold_fact_sales
GROUP BY ALL
