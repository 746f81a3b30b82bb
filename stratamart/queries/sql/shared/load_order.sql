SELECT *
FROM (VALUES (1, 'crm_cust_info'), (2, 'crm_prd_info'), (3, 'crm_sales_details'),
             (4, 'erp_cust_az12'), (5, 'erp_loc_a101'), (6, 'erp_px_cat_g1v2')) AS steps (step_no, table_name)
