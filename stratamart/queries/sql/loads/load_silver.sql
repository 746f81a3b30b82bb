SELECT step_no, table_name, rows_read, rows_loaded, null_values::BIGINT AS null_values
FROM load_order
JOIN (
    SELECT step_no, rows_read, rows_loaded, len(filled) * rows_loaded - list_sum(filled) AS null_values
    FROM (
        SELECT 1, (SELECT count(*) FROM crm_cust_info), count(*), [UNPACK(count(COLUMNS(*)))]
        FROM silver_crm_cust_info
        UNION ALL SELECT 2, count(*), count(*), [UNPACK(count(COLUMNS(*)))] FROM silver_crm_prd_info
        UNION ALL SELECT 3, count(*), count(*), [UNPACK(count(COLUMNS(*)))] FROM silver_crm_sales_details
        UNION ALL SELECT 4, count(*), count(*), [UNPACK(count(COLUMNS(*)))] FROM silver_erp_cust_az12
        UNION ALL SELECT 5, count(*), count(*), [UNPACK(count(COLUMNS(*)))] FROM silver_erp_loc_a101
        UNION ALL SELECT 6, count(*), count(*), [UNPACK(count(COLUMNS(*)))] FROM silver_erp_px_cat_g1v2
    ) AS counts (step_no, rows_read, rows_loaded, filled)
) USING (step_no)
