WITH held AS (
    SELECT lookup_name, upper(rtrim(key, ' ')) AS lookup_key, count(*) AS duplicate_count
    FROM (SELECT 'demographics' AS lookup_name, cid AS key FROM silver_erp_cust_az12
          UNION ALL SELECT 'location', cid FROM silver_erp_loc_a101
          UNION ALL SELECT 'category', id FROM erp_px_cat_g1v2
          UNION ALL SELECT 'product', product_number FROM gold_dim_products)
    WHERE key IS NOT NULL
    GROUP BY ALL),
used AS (
    SELECT lookup_name, upper(rtrim(key, ' ')) AS lookup_key, count(*) AS n
    FROM (SELECT unnest(['demographics', 'location']) AS lookup_name, cst_key AS key FROM silver_crm_cust_info
          UNION ALL SELECT 'category', prd_cat_id FROM current_version_filter
          UNION ALL SELECT 'product', sls_prd_key FROM crm_sales_details)
    GROUP BY ALL)
SELECT held.*, coalesce(n, 0) AS referring_rows, referring_rows * (duplicate_count - 1) AS extra_rows
FROM held LEFT JOIN used USING (lookup_name, lookup_key)
WHERE duplicate_count > 1
