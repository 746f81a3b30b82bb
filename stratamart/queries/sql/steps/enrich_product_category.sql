SELECT p.* EXCLUDE (dwh_create_date), cat, subcat, maintenance
FROM silver_crm_prd_info AS p
LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(prd_cat_id, ' ')) = upper(rtrim(id, ' '))
