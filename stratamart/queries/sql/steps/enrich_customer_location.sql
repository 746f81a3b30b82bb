SELECT c.* EXCLUDE (dwh_create_date), country
FROM silver_crm_cust_info AS c
LEFT JOIN silver_erp_loc_a101 ON upper(rtrim(cst_key, ' ')) = upper(rtrim(cid, ' '))
