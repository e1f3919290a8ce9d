-- Every stored row of raw_partsupp, with stored values unchanged.
SELECT
    PS_PARTKEY,
    PS_SUPPKEY,
    PS_AVAILQTY,
    PS_SUPPLYCOST,
    PS_COMMENT
FROM raw_partsupp
