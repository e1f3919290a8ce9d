-- Per supplier nation and ship month: lines and exact gross value, lines matched to every supplier row and its nation.
SELECT
    n.N_NAME,
    strftime(TRY_CAST(NULLIF(regexp_extract(l.L_SHIPDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE), '%Y-%m') AS ship_month,
    count(*) AS lines,
    CAST(sum(CAST(round(l.L_EXTENDEDPRICE * 100) AS BIGINT)) AS DOUBLE) / 100 AS sum_extendprice
FROM raw_lineitem l
JOIN raw_supplier s ON l.L_SUPPKEY = s.S_SUPPKEY
JOIN raw_nation n ON s.S_NATIONKEY = n.N_NATIONKEY
GROUP BY 1, 2
