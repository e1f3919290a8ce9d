-- Pairs of parts that at least two orders hold together.
WITH held AS (
    SELECT DISTINCT L_ORDERKEY AS o, L_PARTKEY AS p FROM raw_lineitem WHERE L_ORDERKEY IS NOT NULL AND L_PARTKEY IS NOT NULL
), n AS (SELECT p, count(*) AS orders FROM held GROUP BY p),
pairs AS (
    SELECT a.p AS part_a, b.p AS part_b, count(*) AS orders
    FROM held a JOIN held b ON a.o = b.o AND a.p < b.p GROUP BY a.p, b.p HAVING count(*) >= 2
)
SELECT part_a, part_b, pairs.orders, na.orders AS orders_a, nb.orders AS orders_b,
    pairs.orders * (SELECT count(DISTINCT o) FROM held) / (na.orders * nb.orders) AS lift
FROM pairs JOIN n na ON na.p = part_a JOIN n nb ON nb.p = part_b
