-- Lines under way on each calendar day, and their value.
WITH l AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(L_SHIPDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS ship,
        TRY_CAST(NULLIF(regexp_extract(L_RECEIPTDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS receipt,
        CAST(round(L_EXTENDEDPRICE * 100) AS BIGINT) AS cents
    FROM raw_lineitem
), sent AS (
    SELECT * FROM l WHERE receipt > ship
), days AS (
    SELECT CAST(unnest(generate_series(min(ship), max(receipt) - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM sent
)
SELECT d.day, count(s.ship) AS lines, coalesce(CAST(sum(s.cents) AS DOUBLE), 0) / 100 AS value
FROM days d LEFT JOIN sent s ON s.ship <= d.day AND s.receipt > d.day
GROUP BY d.day
