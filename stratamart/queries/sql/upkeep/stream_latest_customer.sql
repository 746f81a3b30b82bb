SELECT * EXCLUDE (batch_no, tie_rank), count(*) OVER (PARTITION BY cst_id) AS rows_seen
FROM customer_versions
WHERE batch_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, received_at DESC, tie_rank) = 1
