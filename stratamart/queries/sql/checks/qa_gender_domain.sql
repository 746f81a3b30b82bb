SELECT gen, count(*) AS row_count, gen IN ('Male', 'Female', 'N/A') AS is_allowed
FROM silver_erp_cust_az12
GROUP BY ALL
