SELECT cst_marital_status, count(*) AS row_count, cst_marital_status IN ('Single', 'Married', 'N/A') AS is_allowed
FROM silver_crm_cust_info
GROUP BY ALL
