-- Parts report: offers inner-joined to parts, suppliers and supplier nations, grouped by nation, type and container.
SELECT
    n.N_NAME, p.P_TYPE, p.P_CONTAINER,
    count(p.P_PARTKEY) AS parts_count,
    CASE WHEN count(p.P_RETAILPRICE) > 0
         THEN CAST(sum(CAST(round(p.P_RETAILPRICE * 100) AS BIGINT)) AS DOUBLE) / (100 * count(p.P_RETAILPRICE)) END AS avg_retailprice,
    CAST(sum(p.P_SIZE) AS BIGINT) AS size,
    CASE WHEN count(p.P_RETAILPRICE) > 0
         THEN CAST(sum(CAST(round(p.P_RETAILPRICE * 100) AS BIGINT)) AS DOUBLE) / (100 * count(p.P_RETAILPRICE)) END AS mean_retailprice,
    min(p.P_RETAILPRICE) AS min_retailprice,
    max(p.P_RETAILPRICE) AS max_retailprice,
    CASE WHEN count(ps.PS_SUPPLYCOST) > 0
         THEN CAST(sum(CAST(round(ps.PS_SUPPLYCOST * 100) AS BIGINT)) AS DOUBLE) / (100 * count(ps.PS_SUPPLYCOST)) END AS avg_supplycost,
    CASE WHEN count(ps.PS_SUPPLYCOST) > 0
         THEN CAST(sum(CAST(round(ps.PS_SUPPLYCOST * 100) AS BIGINT)) AS DOUBLE) / (100 * count(ps.PS_SUPPLYCOST)) END AS mean_supplycost,
    min(ps.PS_SUPPLYCOST) AS min_supplycost,
    max(ps.PS_SUPPLYCOST) AS max_supplycost
FROM raw_part p
JOIN raw_partsupp ps ON p.P_PARTKEY = ps.PS_PARTKEY
JOIN raw_supplier s ON ps.PS_SUPPKEY = s.S_SUPPKEY
JOIN raw_nation n ON s.S_NATIONKEY = n.N_NATIONKEY
GROUP BY n.N_NAME, p.P_TYPE, p.P_CONTAINER
ORDER BY n.N_NAME NULLS FIRST, p.P_TYPE NULLS FIRST, p.P_CONTAINER NULLS FIRST
