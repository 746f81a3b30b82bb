SELECT sls_order_dt, order_date AS result, count(*) AS row_count
FROM sales_before_and_after
WHERE batch_no IS NULL
GROUP BY ALL
