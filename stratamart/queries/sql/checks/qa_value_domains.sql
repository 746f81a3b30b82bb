SELECT 'cst_marital_status' AS column_name, cst_marital_status AS found_value, row_count, is_allowed
FROM qa_marital_status_domain
UNION ALL SELECT 'prd_line', * FROM qa_product_line_domain
UNION ALL SELECT 'gen', * FROM qa_gender_domain
UNION ALL SELECT 'country', * FROM qa_country_domain
UNION ALL
SELECT 'maintenance', min(maintenance), count(*), coalesce(upper(rtrim(maintenance, ' ')) IN ('YES', 'NO'), false)
FROM erp_px_cat_g1v2
GROUP BY upper(rtrim(maintenance, ' '))
