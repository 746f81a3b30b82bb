SELECT cst_gndr, gen, if(cst_gndr = 'N/A' AND gen IS NOT NULL, gen, cst_gndr) AS result, count(*) AS row_count
FROM enrich_customer_demographics
GROUP BY ALL
