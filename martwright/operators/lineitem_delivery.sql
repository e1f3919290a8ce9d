-- Per order line: parsed ship and receipt dates and the delivery time in days.
WITH d AS (
    SELECT
        L_ORDERKEY, L_LINENUMBER, L_SUPPKEY,
        TRY_CAST(NULLIF(regexp_extract(L_SHIPDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS L_SHIPDATE,
        TRY_CAST(NULLIF(regexp_extract(L_RECEIPTDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS L_RECEIPTDATE
    FROM raw_lineitem
)
SELECT *, CAST(L_RECEIPTDATE - L_SHIPDATE AS INTEGER) AS delivery_days FROM d
