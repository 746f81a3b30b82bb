SELECT step_no, table_name,
       CASE WHEN worst_before > 10 THEN 'skipped' WHEN worst > 10 THEN 'failed' ELSE 'loaded' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN files END AS file_count,
       CASE WHEN outcome = 'loaded' THEN good END AS rows_loaded,
       CASE WHEN outcome = 'loaded' THEN bad END AS rows_rejected
FROM bronze_step_counts
