-- Per supplier key on offers: offers, distinct parts, supply cost statistics, total quantity.
SELECT
    PS_SUPPKEY,
    count(*) AS offers,
    count(DISTINCT PS_PARTKEY) AS distinct_parts,
    CASE WHEN count(PS_SUPPLYCOST) > 0
         THEN CAST(sum(CAST(round(PS_SUPPLYCOST * 100) AS BIGINT)) AS DOUBLE) / (100 * count(PS_SUPPLYCOST)) END AS avg_supplycost,
    min(PS_SUPPLYCOST) AS min_supplycost,
    max(PS_SUPPLYCOST) AS max_supplycost,
    CAST(sum(PS_AVAILQTY) AS BIGINT) AS total_availqty
FROM raw_partsupp
WHERE PS_SUPPKEY IS NOT NULL
GROUP BY PS_SUPPKEY
