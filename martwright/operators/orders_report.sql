-- Monthly order report: orders left-joined to buyers and buyer nations, grouped by month, nation and priority.
WITH o AS (
    SELECT *,
        strftime(TRY_CAST(NULLIF(regexp_extract(O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE), '%Y-%m') AS O_MONTH
    FROM raw_orders
)
SELECT
    o.O_MONTH, n.N_NAME, o.O_ORDERPRIORITY,
    count(o.O_ORDERKEY) AS orders_count,
    CASE WHEN count(o.O_TOTALPRICE) > 0
         THEN CAST(sum(CAST(round(o.O_TOTALPRICE * 100) AS BIGINT)) AS DOUBLE) / (100 * count(o.O_TOTALPRICE)) END AS avg_order_price,
    CAST(sum(CAST(round(o.O_TOTALPRICE * 100) AS BIGINT)) AS DOUBLE) / 100 AS sum_order_price,
    min(o.O_TOTALPRICE) AS min_order_price,
    max(o.O_TOTALPRICE) AS max_order_price,
    count(*) FILTER (WHERE o.O_ORDERSTATUS = 'F') AS f_order_status,
    count(*) FILTER (WHERE o.O_ORDERSTATUS = 'O') AS o_order_status,
    count(*) FILTER (WHERE o.O_ORDERSTATUS = 'P') AS p_order_status
FROM o
LEFT JOIN raw_customer c ON o.O_CUSTKEY = c.C_CUSTKEY
LEFT JOIN raw_nation n ON c.C_NATIONKEY = n.N_NATIONKEY
GROUP BY o.O_MONTH, n.N_NAME, o.O_ORDERPRIORITY
ORDER BY n.N_NAME NULLS FIRST, o.O_ORDERPRIORITY NULLS FIRST, o.O_MONTH NULLS FIRST
