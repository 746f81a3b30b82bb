SELECT sls_ord_num, column_name, nullif(day, 0) AS raw_value
FROM (SELECT sls_ord_num, unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt']) AS column_name,
             unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS day
      FROM crm_sales_details)
WHERE day NOT BETWEEN 19000101 AND 20500101
