SELECT * FROM qa_silver_suite UNION ALL SELECT * EXCLUDE (rows_checked) FROM qa_gold_suite
