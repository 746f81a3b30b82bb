-- The silver order lines under business names.
SELECT sls_ord_num AS order_number, upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_cust_id AS customer_id,
       sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       sls_price AS price, sls_quantity AS quantity, sls_sales AS sales_amount
FROM silver_crm_sales_details
