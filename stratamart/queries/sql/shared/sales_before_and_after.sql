-- Every order line of the extract (null batch) and the deliveries, with the cleansed values beside the raw ones.
SELECT *,
       CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS order_date,
       CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS ship_date,
       CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS due_date,
       sls_quantity::BIGINT * abs(sls_price::BIGINT) AS expected,
       if(sls_sales > 0 AND (expected IS NULL OR sls_sales = expected), sls_sales, expected) AS amount,
       if(sls_price IS NULL, sls_sales::BIGINT // nullif(sls_quantity, 0), abs(sls_price::BIGINT)) AS price
FROM (SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM crm_sales_updates)
