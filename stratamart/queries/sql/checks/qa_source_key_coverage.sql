SELECT link_name, upper(rtrim(key, ' ')) AS link_key, min(side) AS only_in, count(*) AS row_count
FROM (SELECT unnest(['demographics', 'location']) AS link_name, 'crm' AS side, cst_key AS key FROM silver_crm_cust_info
      UNION ALL SELECT 'demographics', 'erp', cid FROM silver_erp_cust_az12
      UNION ALL SELECT 'location', 'erp', cid FROM silver_erp_loc_a101
      UNION ALL SELECT 'category', 'crm', prd_cat_id FROM silver_crm_prd_info
      UNION ALL SELECT 'category', 'erp', id FROM erp_px_cat_g1v2)
WHERE key IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT side) = 1
