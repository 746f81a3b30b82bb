SELECT sls_ord_num AS order_number, sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       sls_price AS price, sls_quantity AS quantity, sls_sales AS sales_amount, lines.source_batch,
       cst_id AS customer_id, cst_marital_status AS marital_status, country,
       prd_key AS product_number, cat AS category, prd_cost AS cost
FROM merge_sales_orders AS lines
LEFT JOIN merge_customer_updates ON sls_cust_id = cst_id
LEFT JOIN silver_erp_cust_az12 AS d ON upper(rtrim(cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN silver_erp_loc_a101 AS l ON upper(rtrim(cst_key, ' ')) = upper(rtrim(l.cid, ' '))
LEFT JOIN (SELECT * FROM merge_product_versions WHERE prd_end_dt IS NULL)
    ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(prd_key, ' '))
LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(prd_cat_id, ' ')) = upper(rtrim(id, ' '))
