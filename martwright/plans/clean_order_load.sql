-- What becomes of every raw order and order line: accepted, or the first reason against it.
WITH orders AS (
    SELECT o AS r, O_ORDERKEY, O_ORDERDATE, row_number() OVER (PARTITION BY o) AS copy FROM raw_orders o
), order_keys AS (
    SELECT O_ORDERKEY, count(DISTINCT r) AS versions FROM orders GROUP BY O_ORDERKEY
), judged_orders AS (
    SELECT O_ORDERKEY, CASE
        WHEN O_ORDERKEY IS NULL THEN 'no_key'
        WHEN versions > 1 THEN 'conflict'
        WHEN copy > 1 THEN 'repeat'
        WHEN O_ORDERDATE IS NOT NULL
            AND TRY_CAST(NULLIF(regexp_extract(O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) IS NULL THEN 'bad_date'
        ELSE 'accepted' END AS reason
    FROM orders LEFT JOIN order_keys USING (O_ORDERKEY)
), lines AS (
    SELECT l AS r, L_ORDERKEY, L_LINENUMBER, [L_SHIPDATE, L_COMMITDATE, L_RECEIPTDATE] AS dates,
        row_number() OVER (PARTITION BY l) AS copy FROM raw_lineitem l
), line_keys AS (
    SELECT L_ORDERKEY, L_LINENUMBER, count(DISTINCT r) AS versions FROM lines GROUP BY ALL
), judged_lines AS (
    SELECT CASE
        WHEN L_ORDERKEY IS NULL OR L_LINENUMBER IS NULL THEN 'no_key'
        WHEN versions > 1 THEN 'conflict'
        WHEN copy > 1 THEN 'repeat'
        WHEN len(list_filter(dates, lambda d: d IS NOT NULL
            AND TRY_CAST(NULLIF(regexp_extract(d, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) IS NULL)) > 0 THEN 'bad_date'
        WHEN L_ORDERKEY NOT IN (SELECT O_ORDERKEY FROM judged_orders WHERE reason = 'accepted') THEN 'no_order'
        ELSE 'accepted' END AS reason
    FROM lines LEFT JOIN line_keys USING (L_ORDERKEY, L_LINENUMBER)
)
SELECT 'raw_orders' AS source_table, reason, count(*) AS rows FROM judged_orders GROUP BY reason
UNION ALL
SELECT 'raw_lineitem', reason, count(*) FROM judged_lines GROUP BY reason
