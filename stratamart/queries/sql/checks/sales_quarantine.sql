SELECT * EXCLUDE (batch_no, received_at, is_late, is_wrong),
       concat_ws(',',
           CASE WHEN sls_ord_num IS NULL OR sls_order_dt IS NULL THEN 'missing_order' END,
           CASE WHEN is_late THEN 'date_order' END,
           CASE WHEN is_wrong THEN 'bad_amount' END,
           CASE WHEN (sls_cust_id IN (SELECT cst_id FROM crm_cust_info)) IS NOT TRUE THEN 'unknown_customer' END,
           CASE WHEN (upper(rtrim(sls_prd_key, ' ')) IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_crm_prd_info))
                     IS NOT TRUE THEN 'unknown_product' END) AS reasons
FROM sales_faults
WHERE batch_no IS NULL AND reasons <> ''
