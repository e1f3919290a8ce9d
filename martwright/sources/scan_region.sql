-- Every stored row of raw_region, with stored values unchanged.
SELECT
    R_REGIONKEY,
    R_NAME,
    R_COMMENT
FROM raw_region
