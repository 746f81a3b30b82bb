SELECT lines.*, fact.* EXCLUDE (order_month)
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           count(*) AS bronze_lines, coalesce(sum(sls_sales), 0)::BIGINT AS bronze_amount,
           count(*) AS silver_lines, coalesce(sum(amount), 0)::BIGINT AS silver_amount
    FROM sales_before_and_after
    WHERE batch_no IS NULL
    GROUP BY ALL) AS lines
JOIN (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           count(*) AS gold_lines, coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
           coalesce(sum(sales_amount) FILTER (product_key IS NULL OR customer_key IS NULL), 0)::BIGINT AS orphan_amount
    FROM gold_fact_sales
    GROUP BY ALL) AS fact ON lines.order_month IS NOT DISTINCT FROM fact.order_month
