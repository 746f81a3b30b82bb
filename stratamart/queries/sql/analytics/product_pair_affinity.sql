WITH entries AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM basket_entries)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
       pair_orders / a.baskets AS confidence_a_to_b, pair_orders / b.baskets AS confidence_b_to_a,
       pair_orders * (SELECT count(DISTINCT order_number) FROM entries) / (a.baskets * b.baskets) AS lift
FROM entries AS a JOIN entries AS b ON a.order_number = b.order_number AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets
HAVING pair_orders >= 3
