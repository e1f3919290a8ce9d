"""Trade between nations, and where parts are cheapest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import month_label, month_start
from martwright.functions.measures import merge_total_parts, money_from_parts, money_total_parts
from martwright.operators.enrich import attach_nation, attach_region


def revenue_by_nation_pair(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, supplier: DataFrame,
                           nation: DataFrame, *, scale: int | None = None) -> DataFrame:
    """Discounted revenue per order month, supplier nation and buyer nation.

    A line counts once for each distinct combination that its keys lead to, so
    repeated orders, customers or suppliers don't inflate revenue; keys that lead
    nowhere give null. Lines are reduced per order and supplier, then per month,
    buyer nation and supplier, so a supplier of very many lines meets its nation
    as a few rows. ``scale`` is that of prices and of discounts.
    """
    buyers = attach_nation(customer.select("C_CUSTKEY", "C_NATIONKEY"), "C_NATIONKEY", nation, "left").select(
        "C_CUSTKEY", F.col("N_NAME").alias("buyer_nation")).distinct()
    bought = orders.where(F.col("O_ORDERKEY").isNotNull()).select(
        "O_ORDERKEY", "O_CUSTKEY", month_start("O_ORDERDATE").alias("O_MONTH")).distinct()
    bought = bought.join(buyers, bought["O_CUSTKEY"] == buyers["C_CUSTKEY"], "left").select(
        "O_ORDERKEY", "O_MONTH", "buyer_nation").distinct()
    suppliers = attach_nation(supplier.select("S_SUPPKEY", "S_NATIONKEY"), "S_NATIONKEY", nation, "left").select(
        "S_SUPPKEY", F.col("N_NAME").alias("supplier_nation")).distinct()

    exact = None if scale is None else 2 * scale
    revenue = F.col("L_EXTENDEDPRICE") * (1 - F.col("L_DISCOUNT"))
    if exact is not None:  # binary products carry noise in their last digits
        revenue = F.rint(revenue * 10.0 ** (2 * exact)) / 10.0 ** (2 * exact)
    lines = lineitem.groupBy("L_ORDERKEY", "L_SUPPKEY").agg(
        F.count("*").alias("lines"),
        *money_total_parts(revenue, exact, "revenue"))
    merged = [F.sum("lines").alias("lines"), *merge_total_parts("revenue", exact)]
    lines = lines.join(bought, lines["L_ORDERKEY"] == bought["O_ORDERKEY"], "left")
    lines = lines.groupBy("O_MONTH", "buyer_nation", "L_SUPPKEY").agg(*merged)
    lines = lines.join(suppliers, lines["L_SUPPKEY"] == suppliers["S_SUPPKEY"], "left")
    return lines.groupBy("O_MONTH", "supplier_nation", "buyer_nation").agg(*merged).select(
        month_label("O_MONTH").alias("O_MONTH"), "supplier_nation", "buyer_nation", "lines",
        money_from_parts("revenue", exact).alias("revenue"))


def cheapest_suppliers(part: DataFrame, partsupp: DataFrame, supplier: DataFrame, nation: DataFrame,
                       region: DataFrame) -> DataFrame:
    """Per part and supplier region, every supplier that offers the part at the lowest cost.

    Only a supplier's own lowest offer of a part can be the lowest of all, so
    offers are reduced to it before they meet the suppliers.
    """
    places = attach_region(attach_nation(supplier.select("S_SUPPKEY", "S_NATIONKEY"), "S_NATIONKEY", nation, "inner"),
                           region, "inner").select("S_SUPPKEY", "N_NAME", "R_NAME").distinct()
    offers = partsupp.where(F.col("PS_SUPPLYCOST").isNotNull()).groupBy(
        F.col("PS_PARTKEY").alias("P_PARTKEY"), F.col("PS_SUPPKEY").alias("S_SUPPKEY")).agg(
        F.min("PS_SUPPLYCOST").alias("supply_cost"))
    offers = offers.join(part.select("P_PARTKEY"), "P_PARTKEY", "left_semi").join(places, "S_SUPPKEY")
    lowest = offers.groupBy("P_PARTKEY", "R_NAME").agg(F.min("supply_cost").alias("supply_cost"))
    return offers.join(lowest, ["P_PARTKEY", "R_NAME", "supply_cost"]).select(
        "P_PARTKEY", "R_NAME", "N_NAME", "S_SUPPKEY", "supply_cost")
