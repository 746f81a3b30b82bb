SELECT prd_cost, coalesce(prd_cost, 0) AS result, count(*) AS row_count FROM crm_prd_info GROUP BY ALL
