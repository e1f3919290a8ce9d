-- Per raw table: rows, null, distinct and repeated keys, and exact repeated rows.
SELECT
    'raw_lineitem' AS table_name, 'L_ORDERKEY' AS key_column,
    count(*) AS rows,
    count(*) FILTER (WHERE L_ORDERKEY IS NULL) AS null_keys,
    count(DISTINCT L_ORDERKEY) AS distinct_keys,
    (SELECT count(*) FROM (SELECT L_ORDERKEY FROM raw_lineitem WHERE L_ORDERKEY IS NOT NULL GROUP BY L_ORDERKEY HAVING count(*) > 1)) AS repeated_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_lineitem)) AS repeated_rows
FROM raw_lineitem
UNION ALL
SELECT
    'raw_orders' AS table_name, 'O_ORDERKEY' AS key_column,
    count(*) AS rows,
    count(*) FILTER (WHERE O_ORDERKEY IS NULL) AS null_keys,
    count(DISTINCT O_ORDERKEY) AS distinct_keys,
    (SELECT count(*) FROM (SELECT O_ORDERKEY FROM raw_orders WHERE O_ORDERKEY IS NOT NULL GROUP BY O_ORDERKEY HAVING count(*) > 1)) AS repeated_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS repeated_rows
FROM raw_orders
UNION ALL
SELECT
    'raw_customer' AS table_name, 'C_CUSTKEY' AS key_column,
    count(*) AS rows,
    count(*) FILTER (WHERE C_CUSTKEY IS NULL) AS null_keys,
    count(DISTINCT C_CUSTKEY) AS distinct_keys,
    (SELECT count(*) FROM (SELECT C_CUSTKEY FROM raw_customer WHERE C_CUSTKEY IS NOT NULL GROUP BY C_CUSTKEY HAVING count(*) > 1)) AS repeated_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customer)) AS repeated_rows
FROM raw_customer
UNION ALL
SELECT
    'raw_supplier' AS table_name, 'S_SUPPKEY' AS key_column,
    count(*) AS rows,
    count(*) FILTER (WHERE S_SUPPKEY IS NULL) AS null_keys,
    count(DISTINCT S_SUPPKEY) AS distinct_keys,
    (SELECT count(*) FROM (SELECT S_SUPPKEY FROM raw_supplier WHERE S_SUPPKEY IS NOT NULL GROUP BY S_SUPPKEY HAVING count(*) > 1)) AS repeated_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_supplier)) AS repeated_rows
FROM raw_supplier
UNION ALL
SELECT
    'raw_part' AS table_name, 'P_PARTKEY' AS key_column,
    count(*) AS rows,
    count(*) FILTER (WHERE P_PARTKEY IS NULL) AS null_keys,
    count(DISTINCT P_PARTKEY) AS distinct_keys,
    (SELECT count(*) FROM (SELECT P_PARTKEY FROM raw_part WHERE P_PARTKEY IS NOT NULL GROUP BY P_PARTKEY HAVING count(*) > 1)) AS repeated_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_part)) AS repeated_rows
FROM raw_part
UNION ALL
SELECT
    'raw_partsupp' AS table_name, 'PS_PARTKEY' AS key_column,
    count(*) AS rows,
    count(*) FILTER (WHERE PS_PARTKEY IS NULL) AS null_keys,
    count(DISTINCT PS_PARTKEY) AS distinct_keys,
    (SELECT count(*) FROM (SELECT PS_PARTKEY FROM raw_partsupp WHERE PS_PARTKEY IS NOT NULL GROUP BY PS_PARTKEY HAVING count(*) > 1)) AS repeated_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_partsupp)) AS repeated_rows
FROM raw_partsupp
UNION ALL
SELECT
    'raw_nation' AS table_name, 'N_NATIONKEY' AS key_column,
    count(*) AS rows,
    count(*) FILTER (WHERE N_NATIONKEY IS NULL) AS null_keys,
    count(DISTINCT N_NATIONKEY) AS distinct_keys,
    (SELECT count(*) FROM (SELECT N_NATIONKEY FROM raw_nation WHERE N_NATIONKEY IS NOT NULL GROUP BY N_NATIONKEY HAVING count(*) > 1)) AS repeated_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_nation)) AS repeated_rows
FROM raw_nation
UNION ALL
SELECT
    'raw_region' AS table_name, 'R_REGIONKEY' AS key_column,
    count(*) AS rows,
    count(*) FILTER (WHERE R_REGIONKEY IS NULL) AS null_keys,
    count(DISTINCT R_REGIONKEY) AS distinct_keys,
    (SELECT count(*) FROM (SELECT R_REGIONKEY FROM raw_region WHERE R_REGIONKEY IS NOT NULL GROUP BY R_REGIONKEY HAVING count(*) > 1)) AS repeated_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_region)) AS repeated_rows
FROM raw_region
