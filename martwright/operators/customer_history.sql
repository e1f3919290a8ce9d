-- Periods during which a customer's nation and segment stayed the same.
WITH marked AS (
    SELECT *, row_number() OVER w AS place,
        row_number() OVER w = 1
            OR C_NATIONKEY IS DISTINCT FROM lag(C_NATIONKEY) OVER w
            OR C_MKTSEGMENT IS DISTINCT FROM lag(C_MKTSEGMENT) OVER w AS starts
    FROM raw_customer_log WHERE C_CUSTKEY IS NOT NULL
    WINDOW w AS (PARTITION BY C_CUSTKEY ORDER BY CL_RECORDNO)
), numbered AS (
    SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY C_CUSTKEY ORDER BY CL_RECORDNO) AS period FROM marked
), periods AS (
    SELECT C_CUSTKEY, period, min(CL_RECORDNO) AS first_recordno, count(*) AS records,
        arg_min(struct_pack(n := C_NATIONKEY, s := C_MKTSEGMENT, d := CL_LOADDATE), CL_RECORDNO) AS f
    FROM numbered GROUP BY C_CUSTKEY, period
), dated AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(f.d, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE) AS valid_from
    FROM periods
)
SELECT C_CUSTKEY, first_recordno, f.n AS C_NATIONKEY, f.s AS C_MKTSEGMENT, valid_from,
    lead(valid_from) OVER w AS valid_to, lead(period) OVER w IS NULL AS is_current, records
FROM dated
WINDOW w AS (PARTITION BY C_CUSTKEY ORDER BY period)
