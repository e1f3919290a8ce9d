-- Per ship month and ship mode: lines, dated lines and delivery-day statistics.
WITH d AS (
    SELECT
        L_SHIPMODE,
        TRY_CAST(NULLIF(regexp_extract(L_SHIPDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS ship_date,
        TRY_CAST(NULLIF(regexp_extract(L_RECEIPTDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS receipt_date
    FROM raw_lineitem
)
SELECT
    strftime(ship_date, '%Y-%m') AS ship_month,
    L_SHIPMODE,
    count(*) AS lines,
    count(receipt_date - ship_date) AS dated_lines,
    avg(receipt_date - ship_date) AS mean_delivery_days,
    CAST(min(receipt_date - ship_date) AS INTEGER) AS min_delivery_days,
    CAST(max(receipt_date - ship_date) AS INTEGER) AS max_delivery_days
FROM d
GROUP BY 1, 2
