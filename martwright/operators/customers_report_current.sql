-- Customer report over the latest record of each customer.
WITH current AS (
    SELECT * FROM raw_customer_log WHERE C_CUSTKEY IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY C_CUSTKEY ORDER BY CL_RECORDNO DESC) = 1
)
SELECT
    r.R_NAME, n.N_NAME, c.C_MKTSEGMENT,
    count(*) AS unique_customers_count,
    CAST(sum(CAST(round(c.C_ACCTBAL * 100) AS BIGINT)) AS DOUBLE) / nullif(100 * count(c.C_ACCTBAL), 0) AS avg_acctbal,
    CAST(sum(CAST(round(c.C_ACCTBAL * 100) AS BIGINT)) AS DOUBLE) / nullif(100 * count(c.C_ACCTBAL), 0) AS mean_acctbal,
    min(c.C_ACCTBAL) AS min_acctbal,
    max(c.C_ACCTBAL) AS max_acctbal
FROM current c
LEFT JOIN raw_nation n ON c.C_NATIONKEY = n.N_NATIONKEY
LEFT JOIN raw_region r ON n.N_REGIONKEY = r.R_REGIONKEY
GROUP BY r.R_NAME, n.N_NAME, c.C_MKTSEGMENT
ORDER BY n.N_NAME NULLS FIRST, c.C_MKTSEGMENT NULLS FIRST, r.R_NAME NULLS FIRST
