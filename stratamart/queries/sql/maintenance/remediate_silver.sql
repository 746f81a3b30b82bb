SELECT *
FROM (
    SELECT 'crm_cust_info', cst_id::VARCHAR, 'cst_key', cst_key, trim(cst_key, ' ') FROM silver_crm_cust_info
    UNION ALL SELECT 'crm_prd_info', prd_id::VARCHAR, 'prd_nm', prd_nm, trim(prd_nm, ' ') FROM silver_crm_prd_info
    UNION ALL SELECT 'crm_prd_info', prd_id::VARCHAR, 'prd_cost', prd_cost::VARCHAR, ltrim(prd_cost::VARCHAR, '-')
              FROM silver_crm_prd_info WHERE prd_cost >= -2147483647
    UNION ALL SELECT 'erp_cust_az12', cid, 'bdate', bdate::VARCHAR, NULL
              FROM silver_erp_cust_az12 WHERE year(bdate) < 1924
    UNION ALL SELECT 'erp_px_cat_g1v2', id, 'cat', cat, trim(cat, ' ') FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', id, 'subcat', subcat, trim(subcat, ' ') FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', id, 'maintenance', maintenance,
                     coalesce(MAP {'yes': 'Yes', 'no': 'No'}[lower(trim(maintenance, ' '))], trim(maintenance, ' '))
              FROM erp_px_cat_g1v2
) AS cells (table_name, record_id, column_name, old_value, new_value)
WHERE old_value IS DISTINCT FROM new_value
