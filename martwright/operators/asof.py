"""Orders beside the customer record that was valid when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD = ("CL_RECORDNO", "C_NATIONKEY", "C_MKTSEGMENT", "C_ACCTBAL")


def orders_as_of_customer(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Each order with its buyer's record as of the order date; the record's columns are null if there was none yet.

    The valid record is the last one, by number, of those loaded on or before
    the order date. It is the same for all orders of a buyer's day, so it is found
    once for each buyer and day: both tables are reduced to these before any
    ordering, and a window holds at most a row a day however many orders or
    records a buyer has. The orders then meet the result by buyer and day, which
    spreads a buyer with very many orders over many tasks.
    """
    day = ["O_CUSTKEY", "O_ORDERDATE"]
    loaded = log.where(F.col("C_CUSTKEY").isNotNull() & F.col("CL_LOADDATE").isNotNull()).groupBy(
        F.col("C_CUSTKEY").alias("O_CUSTKEY"), F.col("CL_LOADDATE").alias("O_ORDERDATE")).agg(
        F.max_by(F.struct(*RECORD), "CL_RECORDNO").alias("record"))
    asked = orders.where(F.col("O_CUSTKEY").isNotNull() & F.col("O_ORDERDATE").isNotNull()).select(*day).distinct()
    so_far = Window.partitionBy("O_CUSTKEY").orderBy("O_ORDERDATE")
    days = asked.join(loaded, day, "full").select(*day, F.max("record").over(so_far).alias("record"))
    return orders.join(days, day, "left").select(
        "O_ORDERKEY", "O_CUSTKEY", "O_ORDERDATE", "O_TOTALPRICE", *(f"record.{name}" for name in RECORD))
