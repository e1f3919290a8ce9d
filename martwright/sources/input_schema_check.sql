-- For every column the reports need: whether the raw table stores it, and its type in Spark SQL spelling.
WITH required(table_name, column_name) AS (
    VALUES
    ('raw_lineitem', 'L_ORDERKEY'),
    ('raw_lineitem', 'L_EXTENDEDPRICE'),
    ('raw_lineitem', 'L_DISCOUNT'),
    ('raw_lineitem', 'L_TAX'),
    ('raw_lineitem', 'L_RETURNFLAG'),
    ('raw_lineitem', 'L_SHIPDATE'),
    ('raw_lineitem', 'L_RECEIPTDATE'),
    ('raw_orders', 'O_ORDERKEY'),
    ('raw_orders', 'O_CUSTKEY'),
    ('raw_orders', 'O_ORDERSTATUS'),
    ('raw_orders', 'O_TOTALPRICE'),
    ('raw_orders', 'O_ORDERDATE'),
    ('raw_orders', 'O_ORDERPRIORITY'),
    ('raw_customer', 'C_CUSTKEY'),
    ('raw_customer', 'C_NATIONKEY'),
    ('raw_customer', 'C_ACCTBAL'),
    ('raw_customer', 'C_MKTSEGMENT'),
    ('raw_supplier', 'S_SUPPKEY'),
    ('raw_supplier', 'S_NATIONKEY'),
    ('raw_supplier', 'S_ACCTBAL'),
    ('raw_part', 'P_PARTKEY'),
    ('raw_part', 'P_TYPE'),
    ('raw_part', 'P_SIZE'),
    ('raw_part', 'P_CONTAINER'),
    ('raw_part', 'P_RETAILPRICE'),
    ('raw_partsupp', 'PS_PARTKEY'),
    ('raw_partsupp', 'PS_SUPPKEY'),
    ('raw_partsupp', 'PS_SUPPLYCOST'),
    ('raw_nation', 'N_NATIONKEY'),
    ('raw_nation', 'N_NAME'),
    ('raw_nation', 'N_REGIONKEY'),
    ('raw_region', 'R_REGIONKEY'),
    ('raw_region', 'R_NAME')
)
SELECT
    q.table_name, q.column_name,
    s.data_type IS NOT NULL AS present,
    CASE s.data_type
        WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'SMALLINT' THEN 'smallint'
        WHEN 'TINYINT' THEN 'tinyint' WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float'
        WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean'
        ELSE lower(s.data_type) END AS stored_type
FROM required q
LEFT JOIN information_schema.columns s
    ON s.table_name = q.table_name AND lower(s.column_name) = lower(q.column_name)
