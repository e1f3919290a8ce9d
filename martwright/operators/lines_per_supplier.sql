-- Per supplier key on order lines: lines, exact gross value, distinct orders and parts.
SELECT
    L_SUPPKEY,
    count(*) AS lines,
    CAST(sum(CAST(round(L_EXTENDEDPRICE * 100) AS BIGINT)) AS DOUBLE) / 100 AS sum_extendprice,
    count(DISTINCT L_ORDERKEY) AS distinct_orders,
    count(DISTINCT L_PARTKEY) AS distinct_parts
FROM raw_lineitem
WHERE L_SUPPKEY IS NOT NULL
GROUP BY L_SUPPKEY
