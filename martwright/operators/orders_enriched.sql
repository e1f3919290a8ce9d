-- Orders left-joined to every matching customer row and that customer's nation.
SELECT
    o.O_ORDERKEY, o.O_CUSTKEY, o.O_ORDERSTATUS, o.O_TOTALPRICE,
    TRY_CAST(NULLIF(regexp_extract(o.O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS O_ORDERDATE,
    o.O_ORDERPRIORITY,
    c.C_CUSTKEY, c.C_NATIONKEY, c.C_ACCTBAL, c.C_MKTSEGMENT,
    n.N_NAME, n.N_REGIONKEY
FROM raw_orders o
LEFT JOIN raw_customer c ON o.O_CUSTKEY = c.C_CUSTKEY
LEFT JOIN raw_nation n ON c.C_NATIONKEY = n.N_NATIONKEY
