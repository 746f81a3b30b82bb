SELECT * EXCLUDE (batch_no, received_at, tie_rank), batch_no AS source_batch
FROM customer_versions
QUALIFY row_number() OVER (
    PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, batch_no DESC NULLS LAST, tie_rank) = 1
