SELECT gen,
       coalesce(MAP {'M': 'Male', 'MALE': 'Male', 'F': 'Female', 'FEMALE': 'Female'}[upper(trim(gen, ' '))], 'N/A')
           AS result,
       count(*) AS row_count
FROM erp_cust_az12
GROUP BY ALL
