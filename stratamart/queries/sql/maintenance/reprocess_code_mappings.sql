WITH cells (column_name, code, known, added) AS (
    SELECT 'cst_marital_status', upper(rtrim(cst_marital_status, ' ')), MAP {'S': 'Single', 'M': 'Married'},
           MAP {'SINGLE': 'Single', 'MARRIED': 'Married'}
    FROM latest_per_key
    UNION ALL
    SELECT 'cst_gndr', upper(rtrim(cst_gndr, ' ')), MAP {'M': 'Male', 'F': 'Female'},
           MAP {'MALE': 'Male', 'FEMALE': 'Female'}
    FROM latest_per_key),
labelled (column_name, old_label, added_label, row_count) AS (
    SELECT column_name, coalesce(known[code], 'N/A'), added[code], 1 FROM cells
    UNION ALL SELECT 'prd_line', prd_line, NULL, 1 FROM silver_crm_prd_info
    UNION ALL SELECT 'gen', result, NULL, row_count FROM normalize_erp_gender
    UNION ALL
    SELECT 'country', result,
           MAP {'UK': 'UK', 'U.S.A.': 'USA', 'DEUTSCHLAND': 'Germany', 'FR': 'France', 'CA': 'Canada',
                'AU': 'Australia'}[upper(trim(country, ' '))], row_count
    FROM normalize_country)
SELECT column_name, old_label, coalesce(added_label, old_label) AS new_label, sum(row_count)::BIGINT AS row_count
FROM labelled
GROUP BY ALL
