SELECT raw_value AS sls_due_dt FROM qa_raw_dates_valid WHERE column_name = 'sls_due_dt'
