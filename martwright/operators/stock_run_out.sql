-- Offers whose stock is used up by the lines shipped from them, and the first day on which it is.
WITH stock AS (
    SELECT PS_PARTKEY, PS_SUPPKEY, CAST(max(PS_AVAILQTY) AS BIGINT) AS stock FROM raw_partsupp
    WHERE PS_PARTKEY IS NOT NULL AND PS_SUPPKEY IS NOT NULL AND PS_AVAILQTY IS NOT NULL GROUP BY ALL
), dated AS (
    SELECT L_PARTKEY, L_SUPPKEY, L_QUANTITY,
        TRY_CAST(NULLIF(regexp_extract(L_SHIPDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS day
    FROM raw_lineitem WHERE L_QUANTITY IS NOT NULL
), running AS (
    SELECT PS_PARTKEY, PS_SUPPKEY, stock, day,
        sum(L_QUANTITY) OVER (PARTITION BY PS_PARTKEY, PS_SUPPKEY ORDER BY day) AS so_far,
        sum(L_QUANTITY) OVER (PARTITION BY PS_PARTKEY, PS_SUPPKEY) AS shipped
    FROM stock JOIN dated ON L_PARTKEY = PS_PARTKEY AND L_SUPPKEY = PS_SUPPKEY WHERE day IS NOT NULL
)
SELECT PS_PARTKEY, PS_SUPPKEY, stock, CAST(max(shipped) AS BIGINT) AS shipped, min(day) AS runs_out_on
FROM running WHERE so_far > stock GROUP BY PS_PARTKEY, PS_SUPPKEY, stock
