-- State after dropping table orders: the definition is gone and its folder still holds every monthly order report row.
SELECT 'orders' AS table_name, false AS table_exists, count(*) AS stored_rows
FROM (
    SELECT
        strftime(TRY_CAST(NULLIF(regexp_extract(o.O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE), '%Y-%m') AS O_MONTH,
        n.N_NAME, o.O_ORDERPRIORITY
    FROM raw_orders o
    LEFT JOIN raw_customer c ON o.O_CUSTKEY = c.C_CUSTKEY
    LEFT JOIN raw_nation n ON c.C_NATIONKEY = n.N_NATIONKEY
    GROUP BY 1, 2, 3
)
