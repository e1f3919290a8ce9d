-- Per part and supplier region, the suppliers with the lowest supply cost, ties included.
SELECT DISTINCT p.P_PARTKEY, r.R_NAME, n.N_NAME, s.S_SUPPKEY, ps.PS_SUPPLYCOST AS supply_cost
FROM raw_part p
JOIN raw_partsupp ps ON p.P_PARTKEY = ps.PS_PARTKEY
JOIN raw_supplier s ON ps.PS_SUPPKEY = s.S_SUPPKEY
JOIN raw_nation n ON s.S_NATIONKEY = n.N_NATIONKEY
JOIN raw_region r ON n.N_REGIONKEY = r.R_REGIONKEY
WHERE ps.PS_SUPPLYCOST IS NOT NULL
QUALIFY rank() OVER (PARTITION BY p.P_PARTKEY, r.R_NAME ORDER BY ps.PS_SUPPLYCOST) = 1
