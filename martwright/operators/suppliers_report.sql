-- Supplier report: suppliers inner-joined to nations and regions, grouped by region and nation.
SELECT
    r.R_NAME, n.N_NAME,
    count(s.S_SUPPKEY) AS unique_supplers_count,
    CASE WHEN count(s.S_ACCTBAL) > 0
         THEN CAST(sum(CAST(round(s.S_ACCTBAL * 100) AS BIGINT)) AS DOUBLE) / (100 * count(s.S_ACCTBAL)) END AS avg_acctbal,
    CASE WHEN count(s.S_ACCTBAL) > 0
         THEN CAST(sum(CAST(round(s.S_ACCTBAL * 100) AS BIGINT)) AS DOUBLE) / (100 * count(s.S_ACCTBAL)) END AS mean_acctbal,
    min(s.S_ACCTBAL) AS min_acctbal,
    max(s.S_ACCTBAL) AS max_acctbal
FROM raw_supplier s
JOIN raw_nation n ON s.S_NATIONKEY = n.N_NATIONKEY
JOIN raw_region r ON n.N_REGIONKEY = r.R_REGIONKEY
GROUP BY r.R_NAME, n.N_NAME
ORDER BY r.R_NAME, n.N_NAME
