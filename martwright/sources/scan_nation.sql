-- Every stored row of raw_nation, with stored values unchanged.
SELECT
    N_NATIONKEY,
    N_NAME,
    N_REGIONKEY,
    N_COMMENT
FROM raw_nation
