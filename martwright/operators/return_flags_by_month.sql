-- Per receipt month: lines by exact return flag, and lines with any other or no flag.
SELECT
    strftime(TRY_CAST(NULLIF(regexp_extract(L_RECEIPTDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE), '%Y-%m') AS receipt_month,
    count(*) AS lines,
    count(*) FILTER (WHERE L_RETURNFLAG = 'A') AS A_lines,
    count(*) FILTER (WHERE L_RETURNFLAG = 'R') AS R_lines,
    count(*) FILTER (WHERE L_RETURNFLAG = 'N') AS N_lines,
    count(*) FILTER (WHERE L_RETURNFLAG IS NULL OR L_RETURNFLAG NOT IN ('A', 'R', 'N')) AS other_lines
FROM raw_lineitem
GROUP BY 1
