SELECT c.* EXCLUDE (dwh_create_date), bdate, gen
FROM silver_crm_cust_info AS c
LEFT JOIN silver_erp_cust_az12 ON upper(rtrim(cst_key, ' ')) = upper(rtrim(cid, ' '))
