WITH strict AS (
    SELECT count(*) > 0 AS fails
    FROM sales_before_and_after
    WHERE batch_no IS NULL AND (length(sls_order_dt::VARCHAR) = 8 AND order_date IS NULL
                                OR length(sls_ship_dt::VARCHAR) = 8 AND ship_date IS NULL
                                OR length(sls_due_dt::VARCHAR) = 8 AND due_date IS NULL)),
steps AS (SELECT *, step_no >= 3 AND (SELECT fails FROM strict) AS unfinished FROM load_silver)
SELECT 1 AS attempt_no, step_no, table_name,
       CASE WHEN NOT unfinished THEN 'loaded' WHEN step_no = 3 THEN 'failed' ELSE 'skipped' END AS outcome,
       CASE WHEN NOT unfinished THEN rows_loaded END AS rows_in_table
FROM steps
UNION ALL
SELECT 2, step_no, table_name, if(unfinished, 'loaded', 'kept'), rows_loaded FROM steps
