WITH lines AS (WITH crm_sales_details AS (SELECT * FROM csv_typed_ingest) SELECT * FROM (${silver_crm_sales_details})),
customers AS (
    SELECT f[1]::BIGINT AS id, upper(rtrim(f[2], ' ')) AS number, file_id
    FROM feed_good_lines
    WHERE feed = 'crm_cust_info'
    QUALIFY row_number() OVER (
        PARTITION BY f[1]::BIGINT
        ORDER BY f[7] DESC NULLS LAST, f[2] NULLS FIRST, f[3] NULLS FIRST, f[4] NULLS FIRST, f[5] NULLS FIRST,
                 f[6] NULLS FIRST, file_id) = 1),
products AS (
    SELECT f[2][7:] AS number, upper(rtrim(replace(f[2][:5], '-', '_'), ' ')) AS category, file_id
    FROM feed_good_lines
    WHERE feed = 'crm_prd_info'
    QUALIFY lead(f[6]) OVER (
        PARTITION BY upper(rtrim(f[2], ' '))
        ORDER BY f[6]::TIMESTAMP NULLS FIRST, f[1]::BIGINT NULLS FIRST, f[2] NULLS FIRST, f[3] NULLS FIRST,
                 f[4]::INTEGER NULLS FIRST, f[5] NULLS FIRST, f[7]::TIMESTAMP NULLS FIRST, file_id) IS NULL),
erp AS (SELECT feed, f[1] AS id, file_id FROM feed_good_lines)
SELECT sls_ord_num AS order_number, sls_order_dt AS order_date, sls_sales AS sales_amount,
       customers.id AS customer_id, products.number AS product_number,
       lines.file_id AS sales_file_id, customers.file_id AS customer_file_id, d.file_id AS demographics_file_id,
       l.file_id AS location_file_id, products.file_id AS product_file_id, c.file_id AS category_file_id
FROM lines
LEFT JOIN customers ON sls_cust_id = customers.id
LEFT JOIN erp AS d
    ON d.feed = 'erp_cust_az12' AND customers.number = upper(rtrim(regexp_replace(d.id, '^[Nn][Aa][Ss]', ''), ' '))
LEFT JOIN erp AS l ON l.feed = 'erp_loc_a101' AND customers.number = upper(rtrim(replace(l.id, '-', ''), ' '))
LEFT JOIN products ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(products.number, ' '))
LEFT JOIN erp AS c ON c.feed = 'erp_px_cat_g1v2' AND category = upper(rtrim(c.id, ' '))
WHERE (SELECT max(worst) FROM bronze_step_counts) <= 10
