-- The raw product versions that are left after all deliveries.
SELECT * FROM crm_prd_info ANTI JOIN crm_prd_updates USING (prd_id)
UNION ALL
SELECT DISTINCT * EXCLUDE (batch_no, received_at)
FROM crm_prd_updates
WHERE prd_id IS NOT NULL
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY prd_id)
