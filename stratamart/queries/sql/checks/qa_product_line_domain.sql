SELECT prd_line, count(*) AS row_count, prd_line IN ('Mountain', 'Road', 'Touring', 'Other Sales', 'N/A') AS is_allowed
FROM silver_crm_prd_info
GROUP BY ALL
