SELECT received_at::DATE AS arrival_date, count(*) AS line_count, count(*) FILTER (is_wrong) AS bad_amount_lines,
       count(*) FILTER (is_late OR sls_order_dt IS NULL) AS bad_date_lines,
       count(*) FILTER (is_wrong OR is_late OR sls_order_dt IS NULL) AS failed_lines,
       failed_lines * 10 > line_count AS alert
FROM sales_faults
WHERE batch_no IS NOT NULL
GROUP BY 1
