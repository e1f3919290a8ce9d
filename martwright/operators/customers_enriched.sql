-- Customers left-joined to their nation and that nation's region.
SELECT
    c.C_CUSTKEY, c.C_NATIONKEY, c.C_ACCTBAL, c.C_MKTSEGMENT,
    n.N_NAME, n.N_REGIONKEY, r.R_NAME
FROM raw_customer c
LEFT JOIN raw_nation n ON c.C_NATIONKEY = n.N_NATIONKEY
LEFT JOIN raw_region r ON n.N_REGIONKEY = r.R_REGIONKEY
