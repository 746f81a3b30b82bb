SELECT cst_gndr, coalesce(MAP {'M': 'Male', 'F': 'Female'}[upper(rtrim(cst_gndr, ' '))], 'N/A') AS result,
       count(*) AS row_count
FROM crm_cust_info
GROUP BY ALL
