"""A small hand-made set of raw tables whose report values are worked out by hand.

All names, keys and amounts are made up for the tests. The rows hit every
join and grouping rule: repeated and null keys, nations without a region,
customers without a nation, padded and lower-case texts, and bad dates.
"""

REGION = [(0, "AMERICA", "r0"), (1, "EUROPE", "r1")]
NATION = [(0, "BRAZIL", 0, "n"), (1, "FRANCE", 1, "n"), (2, "ATLANTIS", 9, "n")]
CUSTOMER = [
    (1, "c1", "a", 0, "p", 100.10, "RETAIL", "x"),
    (1, "c1", "a", 0, "p", 300.30, "RETAIL", "x"),   # key repeated with another balance
    (2, "c2", "a", 1, "p", -50.00, " RETAIL ", "x"),  # padded segment is its own group
    (3, "c3", "a", 2, "p", 10.00, "RETAIL", "x"),    # nation without a region
    (4, "c4", "a", 7, "p", None, "RETAIL", "x"),     # nation that does not exist
    (None, "c5", "a", 0, "p", 20.00, "RETAIL", "x"),  # no key: not counted, balance used
]
SUPPLIER = [
    (7, "s7", "a", 0, "p", 10.00, "x"),
    (7, "s7", "a", 0, "p", 20.00, "x"),
    (8, "s8", "a", 2, "p", 5.00, "x"),     # nation without a region: dropped
    (9, "s9", "a", None, "p", 1.00, "x"),  # no nation: dropped
]
PART = [
    (1, "p1", "m", "b", "SMALL TIN", 5, "SM BOX", 10.00, "x"),
    (2, "p2", "m", "b", "SMALL TIN", 7, None, 30.00, "x"),
]
PARTSUPP = [
    (1, 7, 100, 2.00, "x"),
    (1, 8, 100, 4.00, "x"),
    (2, 7, 50, None, "x"),
    (3, 7, 10, 1.00, "x"),   # unknown part
]
ORDERS = [
    (10, 1, "F", 100.00, "2021-01-05", "1-URGENT", "c", 0, "x"),
    (11, 4, "O", 50.00, "2021-01-31", "1-URGENT", "c", 0, "x"),
    (12, None, "p", 25.00, " 2021-02-01", "2-HIGH", "c", 0, "x"),
    (None, 2, "P", 10.00, "2021-02-30", "2-HIGH", "c", 0, "x"),
]
LINEITEM = [
    (10, 1, 7, 1, 1, 10.00, 0.05, 0.01, "A", "O", "2021-01-01", "2021-01-02", "2021-01-04", "i", "AIR", "c"),
    (10, 2, 7, 2, 1, 20.00, 0.10, 0.02, "a", "O", "2021-01-03", "2021-01-02", "2021-01-02", "i", "AIR", "c"),
    (10, 2, 7, 2, 1, 20.00, 0.10, 0.02, "a", "O", "2021-01-03", "2021-01-02", "2021-01-02", "i", "AIR", "c"),
    (11, 1, 8, 1, 1, None, None, 0.03, "R", "F", "bad", None, "2021-02-01", "i", "SHIP", "c"),
    (None, 1, 8, 1, 1, 5.00, 0.00, 0.00, "N", "F", "2021-01-01", None, "2021-01-05", "i", "SHIP", "c"),
]

DDL = {
    "raw_region": "R_REGIONKEY bigint, R_NAME string, R_COMMENT string",
    "raw_nation": "N_NATIONKEY bigint, N_NAME string, N_REGIONKEY bigint, N_COMMENT string",
    "raw_customer": "C_CUSTKEY bigint, C_NAME string, C_ADDRESS string, C_NATIONKEY bigint, C_PHONE string, "
                    "C_ACCTBAL double, C_MKTSEGMENT string, C_COMMENT string",
    "raw_supplier": "S_SUPPKEY bigint, S_NAME string, S_ADDRESS string, S_NATIONKEY bigint, S_PHONE string, "
                    "S_ACCTBAL double, S_COMMENT string",
    "raw_part": "P_PARTKEY bigint, P_NAME string, P_MFGR string, P_BRAND string, P_TYPE string, P_SIZE bigint, "
                "P_CONTAINER string, P_RETAILPRICE double, P_COMMENT string",
    "raw_partsupp": "PS_PARTKEY bigint, PS_SUPPKEY bigint, PS_AVAILQTY int, PS_SUPPLYCOST double, PS_COMMENT string",
    "raw_orders": "O_ORDERKEY bigint, O_CUSTKEY bigint, O_ORDERSTATUS string, O_TOTALPRICE double, "
                  "O_ORDERDATE string, O_ORDERPRIORITY string, O_CLERK string, O_SHIPPRIORITY int, O_COMMENT string",
    "raw_lineitem": "L_ORDERKEY bigint, L_PARTKEY bigint, L_SUPPKEY bigint, L_LINENUMBER int, L_QUANTITY int, "
                    "L_EXTENDEDPRICE double, L_DISCOUNT double, L_TAX double, L_RETURNFLAG string, "
                    "L_LINESTATUS string, L_SHIPDATE string, L_COMMITDATE string, L_RECEIPTDATE string, "
                    "L_SHIPINSTRUCT string, L_SHIPMODE string, L_COMMENT string",
}

ROWS = {
    "raw_region": REGION, "raw_nation": NATION, "raw_customer": CUSTOMER, "raw_supplier": SUPPLIER,
    "raw_part": PART, "raw_partsupp": PARTSUPP, "raw_orders": ORDERS, "raw_lineitem": LINEITEM,
}


def write_tables(spark, root):
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, DDL[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
