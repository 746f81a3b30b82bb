SELECT sls_ord_num, sls_prd_key, column_name, raw_value, new_value
FROM (
    SELECT sls_ord_num, sls_prd_key,
           unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_price']) AS column_name,
           unnest([sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_price])::BIGINT AS raw_value,
           unnest([NULL, NULL, NULL, amount, price]) AS new_value,
           unnest([order_date, ship_date, due_date, NULL, NULL]) AS new_date
    FROM sales_before_and_after
    WHERE batch_no IS NULL)
WHERE new_date IS NULL AND raw_value IS DISTINCT FROM new_value
