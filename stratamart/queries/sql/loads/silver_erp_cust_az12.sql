SELECT ids.result AS cid, births.result AS bdate, genders.result AS gen, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM erp_cust_az12 AS e
JOIN strip_key_prefix AS ids ON e.cid IS NOT DISTINCT FROM ids.cid
JOIN null_future_dates AS births ON e.bdate IS NOT DISTINCT FROM births.bdate
JOIN normalize_erp_gender AS genders ON e.gen IS NOT DISTINCT FROM genders.gen
