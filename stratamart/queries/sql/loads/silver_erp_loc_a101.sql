SELECT ids.result AS cid, countries.result AS country, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM erp_loc_a101 AS e
JOIN strip_key_separators AS ids ON e.cid IS NOT DISTINCT FROM ids.cid
JOIN normalize_country AS countries ON e.country IS NOT DISTINCT FROM countries.country
