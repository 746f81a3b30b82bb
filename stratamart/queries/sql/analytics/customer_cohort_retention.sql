WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
          FROM named_lines
          WHERE customer_id IS NOT NULL
          GROUP BY 1))
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention_rate,
       coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
FROM named_lines JOIN members USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
