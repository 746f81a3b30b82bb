WITH crm_cust_info AS (SELECT * FROM bronze_crm_cust_info),
crm_prd_info AS (SELECT * FROM bronze_crm_prd_info),
crm_sales_details AS (SELECT * FROM bronze_crm_sales_details),
erp_cust_az12 AS (SELECT * FROM bronze_erp_cust_az12),
erp_loc_a101 AS (SELECT * FROM bronze_erp_loc_a101),
erp_px_cat_g1v2 AS (SELECT * FROM bronze_erp_px_cat_g1v2)
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, price, quantity, sales_amount,
       customer_id, country, gender, product_number, category
FROM (${wide_fact})
WHERE (SELECT max(worst) FROM bronze_step_counts) <= 10
