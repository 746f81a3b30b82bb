SELECT sls_ord_num AS order_number, sls_cust_id AS customer_id, s.received_at AS order_received_at,
       min(c.received_at) AS customer_received_at
FROM crm_sales_updates AS s
ANTI JOIN crm_cust_info AS known ON sls_cust_id = known.cst_id
LEFT JOIN crm_cust_updates AS c
       ON sls_cust_id = c.cst_id
      AND c.received_at BETWEEN s.received_at - INTERVAL 168 HOURS AND s.received_at + INTERVAL 168 HOURS
WHERE sls_ord_num IS NOT NULL AND sls_cust_id IS NOT NULL
GROUP BY ALL
