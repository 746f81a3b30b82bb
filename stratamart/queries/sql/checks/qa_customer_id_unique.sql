SELECT * FROM (SELECT cst_id, count(*) AS duplicate_count FROM silver_crm_cust_info GROUP BY ALL)
WHERE duplicate_count > 1 OR cst_id IS NULL
