SELECT country, count(*) AS row_count,
       country IN ('USA', 'Germany', 'France', 'Canada', 'UK', 'Australia', 'N/A') AS is_allowed
FROM silver_erp_loc_a101
GROUP BY ALL
