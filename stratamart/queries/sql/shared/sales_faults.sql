-- Every cleansed order line with the faults that show in the line itself.
SELECT *,
       coalesce(sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt, false) AS is_late,
       NOT coalesce(sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity * sls_price,
                    false) AS is_wrong
FROM cleansed_sales
