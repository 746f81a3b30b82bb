SELECT prd_line,
       coalesce(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))],
                'N/A') AS result,
       count(*) AS row_count
FROM crm_prd_info
GROUP BY ALL
