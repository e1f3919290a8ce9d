-- Rows of each published report: one per group of that report.
SELECT 'lineitems' AS table_name, count(*) AS row_count
FROM (SELECT L_ORDERKEY FROM raw_lineitem WHERE L_ORDERKEY IS NOT NULL GROUP BY L_ORDERKEY)
UNION ALL
SELECT 'orders', count(*)
FROM (
    SELECT
        strftime(TRY_CAST(NULLIF(regexp_extract(o.O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE), '%Y-%m'),
        n.N_NAME, o.O_ORDERPRIORITY
    FROM raw_orders o
    LEFT JOIN raw_customer c ON o.O_CUSTKEY = c.C_CUSTKEY
    LEFT JOIN raw_nation n ON c.C_NATIONKEY = n.N_NATIONKEY
    GROUP BY 1, 2, 3
)
UNION ALL
SELECT 'customers', count(*)
FROM (
    SELECT r.R_NAME, n.N_NAME, c.C_MKTSEGMENT
    FROM raw_customer c
    LEFT JOIN raw_nation n ON c.C_NATIONKEY = n.N_NATIONKEY
    LEFT JOIN raw_region r ON n.N_REGIONKEY = r.R_REGIONKEY
    GROUP BY 1, 2, 3
)
UNION ALL
SELECT 'suppliers', count(*)
FROM (
    SELECT r.R_NAME, n.N_NAME
    FROM raw_supplier s
    JOIN raw_nation n ON s.S_NATIONKEY = n.N_NATIONKEY
    JOIN raw_region r ON n.N_REGIONKEY = r.R_REGIONKEY
    GROUP BY 1, 2
)
UNION ALL
SELECT 'parts', count(*)
FROM (
    SELECT n.N_NAME, p.P_TYPE, p.P_CONTAINER
    FROM raw_part p
    JOIN raw_partsupp ps ON p.P_PARTKEY = ps.PS_PARTKEY
    JOIN raw_supplier s ON ps.PS_SUPPKEY = s.S_SUPPKEY
    JOIN raw_nation n ON s.S_NATIONKEY = n.N_NATIONKEY
    GROUP BY 1, 2, 3
)
