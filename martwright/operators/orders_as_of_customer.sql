-- Each order with the latest customer record that had been loaded by its order date.
WITH orders AS (
    SELECT row_number() OVER () AS line, *,
        TRY_CAST(NULLIF(regexp_extract(O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS day
    FROM raw_orders
), log AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(CL_LOADDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS day
    FROM raw_customer_log
), valid AS (
    SELECT o.line, max(l.CL_RECORDNO) AS CL_RECORDNO
    FROM orders o JOIN log l ON l.C_CUSTKEY = o.O_CUSTKEY AND l.day <= o.day
    GROUP BY o.line
)
SELECT o.O_ORDERKEY, o.O_CUSTKEY, o.day AS O_ORDERDATE, o.O_TOTALPRICE,
    v.CL_RECORDNO, l.C_NATIONKEY, l.C_MKTSEGMENT, l.C_ACCTBAL
FROM orders o
LEFT JOIN valid v ON o.line = v.line
LEFT JOIN log l ON l.CL_RECORDNO = v.CL_RECORDNO
