WITH visits AS (
    SELECT DISTINCT customer_id, order_date AS day FROM named_lines WHERE customer_id IS NOT NULL AND day IS NOT NULL)
SELECT order_date, count(DISTINCT customer_id) FILTER (day = order_date) AS active_1_day,
       count(DISTINCT customer_id) FILTER (day >= order_date - 29) AS active_30_days,
       count(DISTINCT customer_id) AS active_365_days
FROM (SELECT DISTINCT day AS order_date FROM visits)
JOIN visits ON day BETWEEN order_date - 364 AND order_date
GROUP BY 1
