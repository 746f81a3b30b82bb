WITH crm_prd_info AS (SELECT * FROM surviving_product_versions)
SELECT * EXCLUDE (dwh_create_date) FROM (${silver_crm_prd_info})
