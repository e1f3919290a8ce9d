-- Per buyer key: orders, exact order value statistics, first and last valid order date.
SELECT
    O_CUSTKEY,
    count(O_ORDERKEY) AS orders_count,
    CAST(sum(CAST(round(O_TOTALPRICE * 100) AS BIGINT)) AS DOUBLE) / 100 AS sum_order_price,
    CASE WHEN count(O_TOTALPRICE) > 0
         THEN CAST(sum(CAST(round(O_TOTALPRICE * 100) AS BIGINT)) AS DOUBLE) / (100 * count(O_TOTALPRICE)) END AS avg_order_price,
    min(O_TOTALPRICE) AS min_order_price,
    max(O_TOTALPRICE) AS max_order_price,
    min(TRY_CAST(NULLIF(regexp_extract(O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE)) AS first_order_date,
    max(TRY_CAST(NULLIF(regexp_extract(O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE)) AS last_order_date
FROM raw_orders
WHERE O_CUSTKEY IS NOT NULL
GROUP BY O_CUSTKEY
