-- Per foreign key: child rows, null references and references to no parent row.
SELECT
    'raw_lineitem.L_ORDERKEY' AS child_column, 'raw_orders.O_ORDERKEY' AS parent_column,
    count(*) AS rows,
    count(*) FILTER (WHERE c.L_ORDERKEY IS NULL) AS null_rows,
    count(*) FILTER (WHERE c.L_ORDERKEY IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.O_ORDERKEY = c.L_ORDERKEY)) AS orphan_rows
FROM raw_lineitem c
UNION ALL
SELECT
    'raw_lineitem.L_PARTKEY' AS child_column, 'raw_part.P_PARTKEY' AS parent_column,
    count(*) AS rows,
    count(*) FILTER (WHERE c.L_PARTKEY IS NULL) AS null_rows,
    count(*) FILTER (WHERE c.L_PARTKEY IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_part p WHERE p.P_PARTKEY = c.L_PARTKEY)) AS orphan_rows
FROM raw_lineitem c
UNION ALL
SELECT
    'raw_lineitem.L_SUPPKEY' AS child_column, 'raw_supplier.S_SUPPKEY' AS parent_column,
    count(*) AS rows,
    count(*) FILTER (WHERE c.L_SUPPKEY IS NULL) AS null_rows,
    count(*) FILTER (WHERE c.L_SUPPKEY IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_supplier p WHERE p.S_SUPPKEY = c.L_SUPPKEY)) AS orphan_rows
FROM raw_lineitem c
UNION ALL
SELECT
    'raw_orders.O_CUSTKEY' AS child_column, 'raw_customer.C_CUSTKEY' AS parent_column,
    count(*) AS rows,
    count(*) FILTER (WHERE c.O_CUSTKEY IS NULL) AS null_rows,
    count(*) FILTER (WHERE c.O_CUSTKEY IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customer p WHERE p.C_CUSTKEY = c.O_CUSTKEY)) AS orphan_rows
FROM raw_orders c
UNION ALL
SELECT
    'raw_customer.C_NATIONKEY' AS child_column, 'raw_nation.N_NATIONKEY' AS parent_column,
    count(*) AS rows,
    count(*) FILTER (WHERE c.C_NATIONKEY IS NULL) AS null_rows,
    count(*) FILTER (WHERE c.C_NATIONKEY IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_nation p WHERE p.N_NATIONKEY = c.C_NATIONKEY)) AS orphan_rows
FROM raw_customer c
UNION ALL
SELECT
    'raw_supplier.S_NATIONKEY' AS child_column, 'raw_nation.N_NATIONKEY' AS parent_column,
    count(*) AS rows,
    count(*) FILTER (WHERE c.S_NATIONKEY IS NULL) AS null_rows,
    count(*) FILTER (WHERE c.S_NATIONKEY IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_nation p WHERE p.N_NATIONKEY = c.S_NATIONKEY)) AS orphan_rows
FROM raw_supplier c
UNION ALL
SELECT
    'raw_nation.N_REGIONKEY' AS child_column, 'raw_region.R_REGIONKEY' AS parent_column,
    count(*) AS rows,
    count(*) FILTER (WHERE c.N_REGIONKEY IS NULL) AS null_rows,
    count(*) FILTER (WHERE c.N_REGIONKEY IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_region p WHERE p.R_REGIONKEY = c.N_REGIONKEY)) AS orphan_rows
FROM raw_nation c
UNION ALL
SELECT
    'raw_partsupp.PS_PARTKEY' AS child_column, 'raw_part.P_PARTKEY' AS parent_column,
    count(*) AS rows,
    count(*) FILTER (WHERE c.PS_PARTKEY IS NULL) AS null_rows,
    count(*) FILTER (WHERE c.PS_PARTKEY IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_part p WHERE p.P_PARTKEY = c.PS_PARTKEY)) AS orphan_rows
FROM raw_partsupp c
UNION ALL
SELECT
    'raw_partsupp.PS_SUPPKEY' AS child_column, 'raw_supplier.S_SUPPKEY' AS parent_column,
    count(*) AS rows,
    count(*) FILTER (WHERE c.PS_SUPPKEY IS NULL) AS null_rows,
    count(*) FILTER (WHERE c.PS_SUPPKEY IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_supplier p WHERE p.S_SUPPKEY = c.PS_SUPPKEY)) AS orphan_rows
FROM raw_partsupp c
