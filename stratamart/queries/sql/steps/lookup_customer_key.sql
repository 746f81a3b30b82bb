SELECT s.* EXCLUDE (dwh_create_date), customer_key
FROM silver_crm_sales_details AS s
LEFT JOIN gold_dim_customers ON sls_cust_id = customer_id
