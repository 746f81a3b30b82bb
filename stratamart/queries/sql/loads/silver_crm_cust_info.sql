SELECT * EXCLUDE (batch_no, received_at, tie_rank), TIMESTAMP '2025-01-01' AS dwh_create_date
FROM customer_versions
WHERE batch_no IS NULL
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, tie_rank) = 1
