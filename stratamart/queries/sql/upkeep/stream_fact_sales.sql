SELECT * FROM linked_sales WHERE batch_no IS NOT NULL
