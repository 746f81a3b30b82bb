SELECT column_name, raw_value, row_count, row_count / sum(row_count) OVER (PARTITION BY column_name) AS row_share
FROM (
    SELECT 'cst_marital_status', * FROM decode_marital_status
    UNION ALL SELECT 'cst_gndr', * FROM decode_crm_gender
    UNION ALL SELECT 'prd_line', * FROM decode_product_line
    UNION ALL SELECT 'gen', * FROM normalize_erp_gender
    UNION ALL SELECT 'country', * FROM normalize_country
) AS codes (column_name, raw_value, result, row_count)
QUALIFY result = 'N/A'
