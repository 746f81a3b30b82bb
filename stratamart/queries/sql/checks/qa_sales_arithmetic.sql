SELECT row_number() OVER (ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST)
           AS sort_position, *
FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM sales_faults WHERE is_wrong AND batch_no IS NULL)
