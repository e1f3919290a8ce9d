-- Per ship month and ship mode: lines, lines with valid commit and receipt dates, and those received after the commit date.
WITH d AS (
    SELECT
        L_SHIPMODE,
        TRY_CAST(NULLIF(regexp_extract(L_SHIPDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS ship_date,
        TRY_CAST(NULLIF(regexp_extract(L_COMMITDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS commit_date,
        TRY_CAST(NULLIF(regexp_extract(L_RECEIPTDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS receipt_date
    FROM raw_lineitem
), c AS (
    SELECT
        strftime(ship_date, '%Y-%m') AS ship_month,
        L_SHIPMODE,
        count(*) AS lines,
        count(*) FILTER (WHERE commit_date IS NOT NULL AND receipt_date IS NOT NULL) AS judged_lines,
        count(*) FILTER (WHERE receipt_date > commit_date) AS late_lines
    FROM d
    GROUP BY 1, 2
)
SELECT *, CASE WHEN judged_lines > 0 THEN CAST(late_lines AS DOUBLE) / judged_lines END AS late_share
FROM c
