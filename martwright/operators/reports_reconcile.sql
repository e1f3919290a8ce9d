-- Each source row with the number of times its report counts it, summed up per report.
WITH counted AS (
    SELECT 'lineitems_report' AS report_name, 'raw_lineitem' AS source_table,
        CAST(L_ORDERKEY IS NOT NULL AS INT) AS times, L_EXTENDEDPRICE AS value,
        CASE WHEN L_ORDERKEY IS NOT NULL THEN L_EXTENDEDPRICE END AS reported
    FROM raw_lineitem
    UNION ALL
    SELECT 'orders_report', 'raw_orders', count(o.O_ORDERKEY), any_value(o.O_TOTALPRICE), sum(o.O_TOTALPRICE)
    FROM (SELECT row_number() OVER () AS id, * FROM raw_orders) o
    LEFT JOIN raw_customer c ON o.O_CUSTKEY = c.C_CUSTKEY
    LEFT JOIN raw_nation n ON c.C_NATIONKEY = n.N_NATIONKEY
    GROUP BY o.id
    UNION ALL
    SELECT 'customers_report', 'raw_customer', count(c.C_CUSTKEY), NULL, NULL
    FROM (SELECT row_number() OVER () AS id, * FROM raw_customer) c
    LEFT JOIN raw_nation n ON c.C_NATIONKEY = n.N_NATIONKEY
    LEFT JOIN raw_region r ON n.N_REGIONKEY = r.R_REGIONKEY
    GROUP BY c.id
    UNION ALL
    SELECT 'suppliers_report', 'raw_supplier', count(CASE WHEN r.R_REGIONKEY IS NOT NULL THEN s.S_SUPPKEY END), NULL, NULL
    FROM (SELECT row_number() OVER () AS id, * FROM raw_supplier) s
    LEFT JOIN raw_nation n ON s.S_NATIONKEY = n.N_NATIONKEY
    LEFT JOIN raw_region r ON n.N_REGIONKEY = r.R_REGIONKEY
    GROUP BY s.id
    UNION ALL
    SELECT 'parts_report', 'raw_partsupp', count(CASE WHEN n.N_NATIONKEY IS NOT NULL THEN p.P_PARTKEY END), NULL, NULL
    FROM (SELECT row_number() OVER () AS id, * FROM raw_partsupp) ps
    LEFT JOIN raw_part p ON ps.PS_PARTKEY = p.P_PARTKEY
    LEFT JOIN raw_supplier s ON ps.PS_SUPPKEY = s.S_SUPPKEY
    LEFT JOIN raw_nation n ON s.S_NATIONKEY = n.N_NATIONKEY
    GROUP BY ps.id
)
SELECT report_name, source_table, count(*) AS source_rows, CAST(sum(times) AS BIGINT) AS reported_rows,
    count(*) FILTER (times = 0) AS lost_rows, CAST(coalesce(sum(times - 1) FILTER (times > 1), 0) AS BIGINT) AS extra_rows,
    CAST(sum(CAST(round(value * 100) AS HUGEINT)) AS DOUBLE) / 100 AS source_value,
    CAST(sum(CAST(round(reported * 100) AS HUGEINT)) AS DOUBLE) / 100 AS reported_value
FROM counted GROUP BY report_name, source_table
