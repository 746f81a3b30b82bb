SELECT s.* EXCLUDE (dwh_create_date), product_key
FROM silver_crm_sales_details AS s
LEFT JOIN gold_dim_products ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
