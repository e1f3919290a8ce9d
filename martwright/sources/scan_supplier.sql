-- Every stored row of raw_supplier, with stored values unchanged.
SELECT
    S_SUPPKEY,
    S_NAME,
    S_ADDRESS,
    S_NATIONKEY,
    S_PHONE,
    S_ACCTBAL,
    S_COMMENT
FROM raw_supplier
