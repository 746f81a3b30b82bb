SELECT cid, regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS result, count(*) AS row_count FROM erp_cust_az12 GROUP BY ALL
