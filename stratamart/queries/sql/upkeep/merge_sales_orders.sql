SELECT * EXCLUDE (batch_no, received_at), batch_no AS source_batch
FROM cleansed_sales
QUALIFY sls_ord_num IS NULL OR batch_no IS NOT DISTINCT FROM max(batch_no) OVER (PARTITION BY sls_ord_num)
