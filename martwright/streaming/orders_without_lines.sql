-- Orders of which no line ships within 90 days.
WITH o AS (
    SELECT DISTINCT O_ORDERKEY, TRY_CAST(NULLIF(regexp_extract(O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS O_ORDERDATE
    FROM raw_orders
), l AS (
    SELECT L_ORDERKEY, TRY_CAST(NULLIF(regexp_extract(L_SHIPDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS day
    FROM raw_lineitem
)
SELECT O_ORDERKEY, O_ORDERDATE FROM o
WHERE O_ORDERKEY IS NOT NULL AND O_ORDERDATE IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM l WHERE l.L_ORDERKEY = o.O_ORDERKEY AND l.day BETWEEN o.O_ORDERDATE AND o.O_ORDERDATE + 90)
