SELECT 'silver' AS layer, table_name, rows_loaded, 'loaded' AS outcome, NULL::VARCHAR AS error FROM load_silver
