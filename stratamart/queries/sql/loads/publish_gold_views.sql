SELECT 1 AS stage_no, * FROM gold_view_counts
UNION ALL
SELECT 2, *
FROM (
    WITH all_customers AS (
        SELECT * FROM crm_cust_info UNION ALL SELECT * EXCLUDE (batch_no, received_at) FROM crm_cust_updates),
    all_products AS (
        SELECT * FROM crm_prd_info UNION ALL SELECT * EXCLUDE (batch_no, received_at) FROM crm_prd_updates)
    SELECT *
    FROM (
        WITH crm_cust_info AS (SELECT * FROM all_customers), crm_prd_info AS (SELECT * FROM all_products)
        SELECT * FROM (${gold_view_counts})))
