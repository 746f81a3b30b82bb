SELECT * EXCLUDE (batch_no) FROM linked_sales WHERE batch_no IS NULL
