-- The newest change of every supplier that it doesn't delete.
SELECT S_SUPPKEY, SL_VERSION, SL_RECORDNO, S_NAME, S_ADDRESS, S_NATIONKEY, S_PHONE, S_ACCTBAL, S_COMMENT
FROM (
    SELECT *, row_number() OVER (PARTITION BY S_SUPPKEY ORDER BY SL_VERSION DESC, SL_RECORDNO DESC) AS place
    FROM raw_supplier_log WHERE S_SUPPKEY IS NOT NULL AND SL_VERSION IS NOT NULL
)
WHERE place = 1 AND SL_CHANGE IS DISTINCT FROM 'D'
