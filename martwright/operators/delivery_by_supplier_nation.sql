-- Per supplier nation and ship month: lines, delivery times of dated lines, and lines received after their commit date.
WITH d AS (
    SELECT
        L_SUPPKEY,
        TRY_CAST(NULLIF(regexp_extract(L_SHIPDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS ship_date,
        TRY_CAST(NULLIF(regexp_extract(L_COMMITDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS commit_date,
        TRY_CAST(NULLIF(regexp_extract(L_RECEIPTDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS receipt_date
    FROM raw_lineitem
)
SELECT
    n.N_NAME,
    strftime(d.ship_date, '%Y-%m') AS ship_month,
    count(*) AS lines,
    count(d.receipt_date - d.ship_date) AS dated_lines,
    avg(d.receipt_date - d.ship_date) AS mean_delivery_days,
    count(*) FILTER (WHERE d.commit_date IS NOT NULL AND d.receipt_date IS NOT NULL) AS judged_lines,
    count(*) FILTER (WHERE d.receipt_date > d.commit_date) AS late_lines
FROM d
JOIN raw_supplier s ON d.L_SUPPKEY = s.S_SUPPKEY
JOIN raw_nation n ON s.S_NATIONKEY = n.N_NATIONKEY
GROUP BY 1, 2
