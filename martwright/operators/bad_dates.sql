-- Per raw date column: rows, nulls, unreadable texts and padded valid texts.
WITH cols AS (
    SELECT 'raw_lineitem' AS table_name, 'L_SHIPDATE' AS column_name, L_SHIPDATE AS v FROM raw_lineitem
    UNION ALL SELECT 'raw_lineitem', 'L_COMMITDATE', L_COMMITDATE FROM raw_lineitem
    UNION ALL SELECT 'raw_lineitem', 'L_RECEIPTDATE', L_RECEIPTDATE FROM raw_lineitem
    UNION ALL SELECT 'raw_orders', 'O_ORDERDATE', O_ORDERDATE FROM raw_orders
), parsed AS (
    SELECT table_name, column_name, v,
        NULLIF(regexp_extract(v, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS core,
        TRY_CAST(NULLIF(regexp_extract(v, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS d
    FROM cols
)
SELECT
    table_name, column_name,
    count(*) AS rows,
    count(*) FILTER (WHERE v IS NULL) AS null_rows,
    count(*) FILTER (WHERE v IS NOT NULL AND d IS NULL) AS invalid_rows,
    count(*) FILTER (WHERE d IS NOT NULL AND core <> v) AS padded_rows
FROM parsed
GROUP BY table_name, column_name
