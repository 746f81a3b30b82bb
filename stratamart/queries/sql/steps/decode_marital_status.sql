SELECT cst_marital_status,
       coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(rtrim(cst_marital_status, ' '))], 'N/A') AS result,
       count(*) AS row_count
FROM crm_cust_info
GROUP BY ALL
