"""Declared schemas of the raw tables and of the five stored reports.

A raw table is declared once: its columns in order, the type each is read as,
and which columns a report needs. Scans check stored files against these
declarations; publication checks stored reports against the report schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
DATE = T.DateType()


@dataclass(frozen=True)
class RawTable:
    """A raw input table: its stored name, declared columns and required columns."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...]
    date_columns: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The table's key column, its first declared column."""
        return self.columns[0][0]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


LINEITEM = RawTable(
    "raw_lineitem",
    (
        ("L_ORDERKEY", BIGINT),
        ("L_PARTKEY", BIGINT),
        ("L_SUPPKEY", BIGINT),
        ("L_LINENUMBER", INT),
        ("L_QUANTITY", INT),
        ("L_EXTENDEDPRICE", DOUBLE),
        ("L_DISCOUNT", DOUBLE),
        ("L_TAX", DOUBLE),
        ("L_RETURNFLAG", STRING),
        ("L_LINESTATUS", STRING),
        ("L_SHIPDATE", STRING),
        ("L_COMMITDATE", STRING),
        ("L_RECEIPTDATE", STRING),
        ("L_SHIPINSTRUCT", STRING),
        ("L_SHIPMODE", STRING),
        ("L_COMMENT", STRING),
    ),
    (
        "L_ORDERKEY",
        "L_EXTENDEDPRICE",
        "L_DISCOUNT",
        "L_TAX",
        "L_RETURNFLAG",
        "L_SHIPDATE",
        "L_RECEIPTDATE",
    ),
    ("L_SHIPDATE", "L_COMMITDATE", "L_RECEIPTDATE"),
)

ORDERS = RawTable(
    "raw_orders",
    (
        ("O_ORDERKEY", BIGINT),
        ("O_CUSTKEY", BIGINT),
        ("O_ORDERSTATUS", STRING),
        ("O_TOTALPRICE", DOUBLE),
        ("O_ORDERDATE", STRING),
        ("O_ORDERPRIORITY", STRING),
        ("O_CLERK", STRING),
        ("O_SHIPPRIORITY", INT),
        ("O_COMMENT", STRING),
    ),
    ("O_ORDERKEY", "O_CUSTKEY", "O_ORDERSTATUS", "O_TOTALPRICE", "O_ORDERDATE", "O_ORDERPRIORITY"),
    ("O_ORDERDATE",),
)

CUSTOMER = RawTable(
    "raw_customer",
    (
        ("C_CUSTKEY", BIGINT),
        ("C_NAME", STRING),
        ("C_ADDRESS", STRING),
        ("C_NATIONKEY", BIGINT),
        ("C_PHONE", STRING),
        ("C_ACCTBAL", DOUBLE),
        ("C_MKTSEGMENT", STRING),
        ("C_COMMENT", STRING),
    ),
    ("C_CUSTKEY", "C_NATIONKEY", "C_ACCTBAL", "C_MKTSEGMENT"),
)

#: Every customer record as it arrived; a higher record number arrived later.
CUSTOMER_LOG = RawTable(
    "raw_customer_log",
    (("CL_RECORDNO", BIGINT), ("CL_LOADDATE", STRING), *CUSTOMER.columns),
    ("CL_RECORDNO", "CL_LOADDATE", *CUSTOMER.required),
    ("CL_LOADDATE",),
)

SUPPLIER = RawTable(
    "raw_supplier",
    (
        ("S_SUPPKEY", BIGINT),
        ("S_NAME", STRING),
        ("S_ADDRESS", STRING),
        ("S_NATIONKEY", BIGINT),
        ("S_PHONE", STRING),
        ("S_ACCTBAL", DOUBLE),
        ("S_COMMENT", STRING),
    ),
    ("S_SUPPKEY", "S_NATIONKEY", "S_ACCTBAL"),
)

#: Every change to a supplier as it arrived. Of one supplier's changes, a higher version is newer.
SUPPLIER_LOG = RawTable(
    "raw_supplier_log",
    (("SL_RECORDNO", BIGINT), ("SL_LOADDATE", STRING), ("SL_VERSION", BIGINT), ("SL_CHANGE", STRING), *SUPPLIER.columns),
    ("SL_RECORDNO", "SL_VERSION", "SL_CHANGE", *SUPPLIER.required),
    ("SL_LOADDATE",),
)

PART = RawTable(
    "raw_part",
    (
        ("P_PARTKEY", BIGINT),
        ("P_NAME", STRING),
        ("P_MFGR", STRING),
        ("P_BRAND", STRING),
        ("P_TYPE", STRING),
        ("P_SIZE", BIGINT),
        ("P_CONTAINER", STRING),
        ("P_RETAILPRICE", DOUBLE),
        ("P_COMMENT", STRING),
    ),
    ("P_PARTKEY", "P_TYPE", "P_SIZE", "P_CONTAINER", "P_RETAILPRICE"),
)

PARTSUPP = RawTable(
    "raw_partsupp",
    (
        ("PS_PARTKEY", BIGINT),
        ("PS_SUPPKEY", BIGINT),
        ("PS_AVAILQTY", INT),
        ("PS_SUPPLYCOST", DOUBLE),
        ("PS_COMMENT", STRING),
    ),
    ("PS_PARTKEY", "PS_SUPPKEY", "PS_SUPPLYCOST"),
)

NATION = RawTable(
    "raw_nation",
    (
        ("N_NATIONKEY", BIGINT),
        ("N_NAME", STRING),
        ("N_REGIONKEY", BIGINT),
        ("N_COMMENT", STRING),
    ),
    ("N_NATIONKEY", "N_NAME", "N_REGIONKEY"),
)

REGION = RawTable(
    "raw_region",
    (
        ("R_REGIONKEY", BIGINT),
        ("R_NAME", STRING),
        ("R_COMMENT", STRING),
    ),
    ("R_REGIONKEY", "R_NAME"),
)

RAW_TABLES: tuple[RawTable, ...] = (LINEITEM, ORDERS, CUSTOMER, SUPPLIER, PART, PARTSUPP, NATION, REGION)
RAW_BY_NAME = {t.name: t for t in (*RAW_TABLES, CUSTOMER_LOG, SUPPLIER_LOG)}


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINEITEMS_REPORT = _struct(
    ("L_ORDERKEY", BIGINT),
    ("count", BIGINT),
    ("sum_extendprice", DOUBLE),
    ("mean_discount", DOUBLE),
    ("mean_tax", DOUBLE),
    ("delivery_days", DOUBLE),
    ("A_return_flags", BIGINT),
    ("R_return_flags", BIGINT),
    ("N_return_flags", BIGINT),
)

ORDERS_REPORT = _struct(
    ("O_MONTH", STRING),
    ("N_NAME", STRING),
    ("O_ORDERPRIORITY", STRING),
    ("orders_count", BIGINT),
    ("avg_order_price", DOUBLE),
    ("sum_order_price", DOUBLE),
    ("min_order_price", DOUBLE),
    ("max_order_price", DOUBLE),
    ("f_order_status", BIGINT),
    ("o_order_status", BIGINT),
    ("p_order_status", BIGINT),
)

CUSTOMERS_REPORT = _struct(
    ("R_NAME", STRING),
    ("N_NAME", STRING),
    ("C_MKTSEGMENT", STRING),
    ("unique_customers_count", BIGINT),
    ("avg_acctbal", DOUBLE),
    ("mean_acctbal", DOUBLE),
    ("min_acctbal", DOUBLE),
    ("max_acctbal", DOUBLE),
)

# The column name unique_supplers_count is spelled this way in the published table.
SUPPLIERS_REPORT = _struct(
    ("R_NAME", STRING),
    ("N_NAME", STRING),
    ("unique_supplers_count", BIGINT),
    ("avg_acctbal", DOUBLE),
    ("mean_acctbal", DOUBLE),
    ("min_acctbal", DOUBLE),
    ("max_acctbal", DOUBLE),
)

PARTS_REPORT = _struct(
    ("N_NAME", STRING),
    ("P_TYPE", STRING),
    ("P_CONTAINER", STRING),
    ("parts_count", BIGINT),
    ("avg_retailprice", DOUBLE),
    ("size", BIGINT),
    ("mean_retailprice", DOUBLE),
    ("min_retailprice", DOUBLE),
    ("max_retailprice", DOUBLE),
    ("avg_supplycost", DOUBLE),
    ("mean_supplycost", DOUBLE),
    ("min_supplycost", DOUBLE),
    ("max_supplycost", DOUBLE),
)

# Published table name -> stored report schema.
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "lineitems": LINEITEMS_REPORT,
    "orders": ORDERS_REPORT,
    "customers": CUSTOMERS_REPORT,
    "suppliers": SUPPLIERS_REPORT,
    "parts": PARTS_REPORT,
}

# Published table name -> folder name of its stored report.
REPORT_FOLDERS: dict[str, str] = {
    "lineitems": "lineitems_report",
    "orders": "orders_report",
    "customers": "customers_report",
    "suppliers": "suppliers_report",
    "parts": "parts_report",
}
