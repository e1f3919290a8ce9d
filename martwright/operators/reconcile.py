"""Account for every raw row behind the reports: reported once, more than once, or not at all.

How often a row is reported follows from how many rows its keys match. Rows are
counted per key first and meet the number of matches afterwards, so nothing is
multiplied, however often a key repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import money_sum


def _matches(df: DataFrame, key: str, name: str, times: Column | None = None) -> DataFrame:
    """For each key, how many rows a join finds under it."""
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"{name}_key")).agg(
        F.sum(F.lit(1) if times is None else times).alias(name))


def _balance(rows: DataFrame, times: Column) -> DataFrame:
    """Totals over ``rows`` (``n`` equal rows each), every one of which is reported ``times``."""
    n, none = F.col("n"), F.lit(0).cast("bigint")
    return rows.withColumn("times", F.coalesce(times, none)).agg(
        F.coalesce(F.sum(n), none).alias("source_rows"),
        F.coalesce(F.sum(F.when(F.col("times") == 0, n)), none).alias("lost_rows"),
        F.coalesce(F.sum(F.when(F.col("times") > 1, n * (F.col("times") - 1))), none).alias("extra_rows"))


def balances(t) -> dict[str, DataFrame]:
    """For each report, its source rows, how many are lost, and how many more are added by repeated keys.

    ``t`` maps names of raw tables to DataFrames.
    """
    count = F.count("*").alias("n")
    regions = _matches(t["raw_region"], "R_REGIONKEY", "regions")
    nations = t["raw_nation"].join(regions, F.col("N_REGIONKEY") == F.col("regions_key"), "left")
    kept = _matches(nations, "N_NATIONKEY", "kept", F.coalesce("regions", F.lit(1)))  # unknown regions stay
    whole = _matches(nations, "N_NATIONKEY", "whole", F.coalesce("regions", F.lit(0)))
    named = _matches(t["raw_nation"], "N_NATIONKEY", "named")

    lines = t["raw_lineitem"].groupBy(F.col("L_ORDERKEY").isNotNull().alias("keyed")).agg(count)

    buyers = t["raw_customer"].join(named, F.col("C_NATIONKEY") == F.col("named_key"), "left")
    buyers = _matches(buyers, "C_CUSTKEY", "buyers", F.coalesce("named", F.lit(1)))
    orders = t["raw_orders"].groupBy("O_CUSTKEY", F.col("O_ORDERKEY").isNotNull().alias("keyed")).agg(count)
    orders = orders.join(buyers, F.col("O_CUSTKEY") == F.col("buyers_key"), "left")

    customers = t["raw_customer"].groupBy("C_NATIONKEY", F.col("C_CUSTKEY").isNotNull().alias("keyed")).agg(count)
    customers = customers.join(kept, F.col("C_NATIONKEY") == F.col("kept_key"), "left")

    suppliers = t["raw_supplier"].groupBy("S_NATIONKEY", F.col("S_SUPPKEY").isNotNull().alias("keyed")).agg(count)
    suppliers = suppliers.join(whole, F.col("S_NATIONKEY") == F.col("whole_key"), "left")

    sellers = t["raw_supplier"].join(named, F.col("S_NATIONKEY") == F.col("named_key"))
    sellers = _matches(sellers, "S_SUPPKEY", "sellers", F.col("named"))
    offers = t["raw_partsupp"].groupBy("PS_PARTKEY", "PS_SUPPKEY").agg(count)
    offers = offers.join(sellers, F.col("PS_SUPPKEY") == F.col("sellers_key"), "left").join(
        _matches(t["raw_part"], "P_PARTKEY", "parts"), F.col("PS_PARTKEY") == F.col("parts_key"), "left")

    keyed = lambda times: F.when(F.col("keyed"), F.coalesce(times, F.lit(1)))
    return {
        "lineitems": _balance(lines, keyed(F.lit(1))),
        "orders": _balance(orders, keyed(F.col("buyers"))),
        "customers": _balance(customers, keyed(F.col("kept"))),
        "suppliers": _balance(suppliers, F.when(F.col("keyed"), F.col("whole"))),
        "parts": _balance(offers, F.col("sellers") * F.col("parts")),
    }


#: For each report: its source, its count, and the money totals of source and report that must agree.
SOURCES = {
    "lineitems": ("raw_lineitem", "count", "L_EXTENDEDPRICE", "sum_extendprice"),
    "orders": ("raw_orders", "orders_count", "O_TOTALPRICE", "sum_order_price"),
    "customers": ("raw_customer", "unique_customers_count", None, None),
    "suppliers": ("raw_supplier", "unique_supplers_count", None, None),
    "parts": ("raw_partsupp", "parts_count", None, None),
}


def reports_reconcile(t, reports: dict[str, DataFrame], *, scale: int | None = None) -> DataFrame:
    """Rows and money of each report beside those of its source, one row a report."""
    found = []
    for name, balance in balances(t).items():
        source, rows, value, total = SOURCES[name]
        money = lambda c: F.lit(None).cast("double") if c is None else money_sum(c, scale)
        label = F.lit(f"{name}_report").alias("report_name"), F.lit(source).alias("source_table")
        found += [
            balance.select(*label, "*"),
            t[source].agg(money(value).alias("source_value")).select(*label, "*"),
            reports[name].agg(F.coalesce(F.sum(rows), F.lit(0)).alias("reported_rows"),
                              money(total).alias("reported_value")).select(*label, "*"),
        ]
    columns = ("source_rows", "reported_rows", "lost_rows", "extra_rows", "source_value", "reported_value")
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return every.groupBy("report_name", "source_table").agg(*[F.max(c).alias(c) for c in columns])
