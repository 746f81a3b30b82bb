WITH costs AS (
    SELECT upper(rtrim(prd_key, ' ')) AS number, prd_start_dt, prd_cost
    FROM silver_crm_prd_info
    WHERE prd_start_dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY number, prd_start_dt ORDER BY prd_id DESC NULLS LAST, prd_cost DESC) = 1)
SELECT product_number, year(order_date)::INTEGER AS order_year, count(*) AS line_count,
       count(*) - count(prd_cost) AS uncosted_lines,
       coalesce(sum(sales_amount) FILTER (prd_cost IS NOT NULL), 0)::BIGINT AS costed_sales,
       coalesce(sum(quantity::BIGINT * prd_cost), 0)::BIGINT AS total_cost, costed_sales - total_cost AS margin
FROM named_lines ASOF LEFT JOIN costs ON product_number = number AND order_date >= prd_start_dt
WHERE product_number IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL
GROUP BY 1, 2
