-- Offers inner-joined to their part, their supplier and the supplier's nation.
SELECT
    p.P_PARTKEY, p.P_TYPE, p.P_SIZE, p.P_CONTAINER, p.P_RETAILPRICE,
    ps.PS_SUPPKEY, ps.PS_SUPPLYCOST, s.S_NATIONKEY, n.N_NAME
FROM raw_part p
JOIN raw_partsupp ps ON p.P_PARTKEY = ps.PS_PARTKEY
JOIN raw_supplier s ON ps.PS_SUPPKEY = s.S_SUPPKEY
JOIN raw_nation n ON s.S_NATIONKEY = n.N_NATIONKEY
