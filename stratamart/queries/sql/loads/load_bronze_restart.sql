SELECT attempt_no, step_no, table_name,
       CASE WHEN worst_before > allowed THEN 'skipped'
            WHEN worst > allowed THEN 'failed'
            WHEN attempt_no = 2 AND greatest(worst, worst_before) <= 5 THEN 'kept'
            ELSE 'loaded' END AS outcome,
       CASE WHEN outcome IN ('loaded', 'kept') THEN good END AS rows_in_table
FROM (SELECT 1 AS attempt_no, 5 AS allowed, * FROM bronze_step_counts
      UNION ALL SELECT 2, 10, * FROM bronze_step_counts)
