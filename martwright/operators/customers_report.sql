-- Customer report: customers left-joined to nations and regions, grouped by region, nation and segment.
SELECT
    r.R_NAME, n.N_NAME, c.C_MKTSEGMENT,
    count(c.C_CUSTKEY) AS unique_customers_count,
    CASE WHEN count(c.C_ACCTBAL) > 0
         THEN CAST(sum(CAST(round(c.C_ACCTBAL * 100) AS BIGINT)) AS DOUBLE) / (100 * count(c.C_ACCTBAL)) END AS avg_acctbal,
    CASE WHEN count(c.C_ACCTBAL) > 0
         THEN CAST(sum(CAST(round(c.C_ACCTBAL * 100) AS BIGINT)) AS DOUBLE) / (100 * count(c.C_ACCTBAL)) END AS mean_acctbal,
    min(c.C_ACCTBAL) AS min_acctbal,
    max(c.C_ACCTBAL) AS max_acctbal
FROM raw_customer c
LEFT JOIN raw_nation n ON c.C_NATIONKEY = n.N_NATIONKEY
LEFT JOIN raw_region r ON n.N_REGIONKEY = r.R_REGIONKEY
GROUP BY r.R_NAME, n.N_NAME, c.C_MKTSEGMENT
ORDER BY n.N_NAME NULLS FIRST, c.C_MKTSEGMENT NULLS FIRST, r.R_NAME NULLS FIRST
