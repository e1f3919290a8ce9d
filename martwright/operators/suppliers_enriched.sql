-- Suppliers inner-joined to their nation and that nation's region.
SELECT s.S_SUPPKEY, s.S_NATIONKEY, s.S_ACCTBAL, n.N_NAME, r.R_NAME
FROM raw_supplier s
JOIN raw_nation n ON s.S_NATIONKEY = n.N_NATIONKEY
JOIN raw_region r ON n.N_REGIONKEY = r.R_REGIONKEY
