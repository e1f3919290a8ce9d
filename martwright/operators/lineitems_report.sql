-- Per-order line report: lines with an order key, grouped by order.
-- Money and rates are summed exactly in cents; dates are valid only as trimmed YYYY-MM-DD texts naming real days.
WITH lines AS (
    SELECT
        L_ORDERKEY, L_EXTENDEDPRICE, L_DISCOUNT, L_TAX, L_RETURNFLAG,
        TRY_CAST(NULLIF(regexp_extract(L_SHIPDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS ship_date,
        TRY_CAST(NULLIF(regexp_extract(L_RECEIPTDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS receipt_date
    FROM raw_lineitem
    WHERE L_ORDERKEY IS NOT NULL
)
SELECT
    L_ORDERKEY,
    count(L_ORDERKEY) AS "count",
    CAST(sum(CAST(round(L_EXTENDEDPRICE * 100) AS BIGINT)) AS DOUBLE) / 100 AS sum_extendprice,
    CASE WHEN count(L_DISCOUNT) > 0
         THEN CAST(sum(CAST(round(L_DISCOUNT * 100) AS BIGINT)) AS DOUBLE) / (100 * count(L_DISCOUNT)) END AS mean_discount,
    CASE WHEN count(L_TAX) > 0
         THEN CAST(sum(CAST(round(L_TAX * 100) AS BIGINT)) AS DOUBLE) / (100 * count(L_TAX)) END AS mean_tax,
    avg(receipt_date - ship_date) AS delivery_days,
    count(*) FILTER (WHERE L_RETURNFLAG = 'A') AS A_return_flags,
    count(*) FILTER (WHERE L_RETURNFLAG = 'R') AS R_return_flags,
    count(*) FILTER (WHERE L_RETURNFLAG = 'N') AS N_return_flags
FROM lines
GROUP BY L_ORDERKEY
ORDER BY L_ORDERKEY
