SELECT row_number() OVER (ORDER BY country, cid NULLS FIRST) AS sort_position, cid, country FROM silver_erp_loc_a101
