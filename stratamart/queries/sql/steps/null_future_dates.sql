SELECT bdate, CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS result, count(*) AS row_count
FROM erp_cust_az12
GROUP BY ALL
