WITH totals AS (SELECT count(DISTINCT order_number) AS n, greatest(10, n / 5000) AS needed FROM basket_entries),
twos AS (
    SELECT order_number, [a.product, b.product] AS members
    FROM basket_entries AS a JOIN basket_entries AS b USING (order_number)
    WHERE a.product < b.product
    QUALIFY count(*) OVER (PARTITION BY a.product, b.product) >= (SELECT needed FROM totals)),
threes AS (
    SELECT order_number, list_append(s.members, product) AS members
    FROM twos AS s JOIN basket_entries USING (order_number)
    WHERE s.members[2] < product
    QUALIFY count(*) OVER (PARTITION BY s.members, product) >= (SELECT needed FROM totals)),
fours AS (
    SELECT order_number, list_append(s.members, product) AS members
    FROM threes AS s JOIN basket_entries USING (order_number)
    WHERE s.members[3] < product
    QUALIFY count(*) OVER (PARTITION BY s.members, product) >= (SELECT needed FROM totals))
SELECT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3, members[4] AS product_4,
       len(members)::INTEGER AS set_size, count(*) AS order_count, count(*) / (SELECT n FROM totals) AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY members
