SELECT * EXCLUDE (batch_no, received_at), TIMESTAMP '2025-01-01' AS dwh_create_date
FROM cleansed_sales
WHERE batch_no IS NULL
