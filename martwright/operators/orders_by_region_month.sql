-- Per order month and buyer region: orders and exact order value; unmatched orders under a null region.
SELECT
    strftime(TRY_CAST(NULLIF(regexp_extract(o.O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE), '%Y-%m') AS O_MONTH,
    r.R_NAME,
    count(o.O_ORDERKEY) AS orders_count,
    CAST(sum(CAST(round(o.O_TOTALPRICE * 100) AS BIGINT)) AS DOUBLE) / 100 AS sum_order_price
FROM raw_orders o
LEFT JOIN raw_customer c ON o.O_CUSTKEY = c.C_CUSTKEY
LEFT JOIN raw_nation n ON c.C_NATIONKEY = n.N_NATIONKEY
LEFT JOIN raw_region r ON n.N_REGIONKEY = r.R_REGIONKEY
GROUP BY 1, 2
