SELECT * FROM (SELECT prd_id, count(*) AS duplicate_count FROM silver_crm_prd_info GROUP BY ALL)
WHERE duplicate_count > 1 OR prd_id IS NULL
