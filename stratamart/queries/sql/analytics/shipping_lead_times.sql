SELECT country, order_month, count(*) AS line_count, avg(days) AS avg_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month, (shipping_date - order_date)::INTEGER AS days
      FROM wide_fact)
WHERE days >= 0
GROUP BY 1, 2
