WITH fitting_sales AS (SELECT * FROM silver_crm_sales_details WHERE coalesce(abs(sls_sales), 0) < 10000000000000000),
measured (table_name, layout, row_count, rows_set_aside, filled, totals) AS (
    SELECT 'crm_cust_info',
           'cst_id:bigint cst_key cst_firstname cst_lastname cst_marital_status cst_gndr cst_create_date:date',
           count(*), 0, [UNPACK(count(COLUMNS(*)))], NULL
    FROM silver_crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info',
           'prd_id:bigint prd_cat_id prd_key prd_nm prd_cost:decimal(18,2) prd_line prd_start_dt:date prd_end_dt:date',
           count(*), 0, [UNPACK(count(COLUMNS(*)))], MAP {'prd_cost': sum(prd_cost)}
    FROM silver_crm_prd_info
    UNION ALL
    SELECT 'crm_sales_details',
           'sls_ord_num sls_prd_key sls_cust_id:bigint sls_order_dt:date sls_ship_dt:date sls_due_dt:date '
               || 'sls_sales:decimal(18,2) sls_quantity:int sls_price:decimal(18,2)',
           count(*), (SELECT count(*) FROM crm_sales_details) - count(*), [UNPACK(count(COLUMNS(*)))],
           MAP {'sls_sales': sum(sls_sales), 'sls_price': sum(sls_price)}
    FROM fitting_sales
    UNION ALL
    SELECT 'erp_cust_az12', 'cid bdate:date gen', count(*), 0, [UNPACK(count(COLUMNS(*)))], NULL
    FROM silver_erp_cust_az12
    UNION ALL
    SELECT 'erp_loc_a101', 'cid country', count(*), 0, [UNPACK(count(COLUMNS(*)))], NULL FROM silver_erp_loc_a101
    UNION ALL
    SELECT 'erp_px_cat_g1v2', 'id cat subcat maintenance', count(*), 0, [UNPACK(count(COLUMNS(*)))], NULL
    FROM silver_erp_px_cat_g1v2),
listed AS (
    SELECT *, string_split(unnest(entries), ':') AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT *, ' dwh_create_date:timestamp_ntz dwh_loaded_by source_file_name batch_id:bigint' AS ending,
                 string_split(layout || ending, ' ') AS entries
          FROM measured))
SELECT table_name, entry[1] AS column_name, place::INTEGER AS column_position,
       coalesce(entry[2], 'string') AS column_type,
       CASE WHEN place > len(filled) THEN 'added' WHEN column_type LIKE 'decimal%' THEN 'retyped' ELSE 'kept' END
           AS change_type,
       row_count, rows_set_aside::BIGINT AS rows_set_aside, row_count - coalesce(filled[place], 0) AS null_count,
       CASE WHEN change_type = 'retyped' THEN coalesce(totals[entry[1]], 0) END::DECIMAL(38, 2) AS money_total
FROM listed
