SELECT *, regexp_matches(found_value, '^ +[^ ]') AS breaks_match
FROM (
    SELECT 'cst_key' AS column_name, cst_key AS found_value FROM silver_crm_cust_info
    UNION ALL SELECT 'prd_nm', prd_nm FROM silver_crm_prd_info
    UNION ALL SELECT unnest(['cat', 'subcat', 'maintenance']), unnest([cat, subcat, maintenance]) FROM erp_px_cat_g1v2)
WHERE found_value LIKE ' %' OR found_value LIKE '% '
