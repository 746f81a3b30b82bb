SELECT after_batch AS batch_no, date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS line_count,
       coalesce(sum(sls_quantity), 0)::BIGINT AS total_quantity, coalesce(sum(sls_sales), 0)::BIGINT AS total_sales
FROM (
    SELECT *
    FROM (SELECT DISTINCT batch_no AS after_batch FROM crm_sales_updates)
    JOIN cleansed_sales ON batch_no IS NULL OR batch_no <= after_batch
    QUALIFY sls_ord_num IS NULL
         OR batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY after_batch, sls_ord_num))
GROUP BY 1, 2
