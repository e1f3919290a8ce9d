-- Discounted revenue per order month, supplier nation and buyer nation; a line counts once for each combination.
WITH lines AS (
    SELECT row_number() OVER () AS line, * FROM raw_lineitem
), led AS (
    SELECT DISTINCT l.line,
        strftime(TRY_CAST(NULLIF(regexp_extract(o.O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE), '%Y-%m') AS O_MONTH,
        sn.N_NAME AS supplier_nation, bn.N_NAME AS buyer_nation,
        CAST(round(l.L_EXTENDEDPRICE * (1 - l.L_DISCOUNT) * 10000) AS BIGINT) AS revenue
    FROM lines l
    LEFT JOIN raw_orders o ON l.L_ORDERKEY = o.O_ORDERKEY
    LEFT JOIN raw_customer c ON o.O_CUSTKEY = c.C_CUSTKEY
    LEFT JOIN raw_nation bn ON c.C_NATIONKEY = bn.N_NATIONKEY
    LEFT JOIN raw_supplier s ON l.L_SUPPKEY = s.S_SUPPKEY
    LEFT JOIN raw_nation sn ON s.S_NATIONKEY = sn.N_NATIONKEY
)
SELECT O_MONTH, supplier_nation, buyer_nation, count(*) AS lines, CAST(sum(revenue) AS DOUBLE) / 10000 AS revenue
FROM led GROUP BY ALL
